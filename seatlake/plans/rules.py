"""Rules that all but settle the exam track of a plan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.functions.text import clean_text
from seatlake.plans.insights import spelled_track
from seatlake.session import work_root

CONDITIONS = ["city", "sub_type", "major_code", "uniname"]


def _matches(left: str, right: str, names: list[str]) -> Column:
    """Rows of two aliased tables that agree on all ``names``, a null being a value."""
    found = F.lit(True)
    for name in names:
        found = found & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return found


def track_rules(plans: DataFrame, least_rows: int = 50, share: float = 0.9, longest: int = 3) -> DataFrame:
    """Conditions on province, major category, major and university under which at least ``share`` of the rows have one track.

    Conditions grow level by level, from one column to ``longest``. The plans are first
    counted by all columns and track. After each level, values that too few rows
    have are dropped from these counts, as no longer condition with them can be met by
    enough rows; the counts shrink to what the next level can still use. A rule that only
    narrows a shorter rule for the same track is left out. ``share`` must exceed one half.
    """
    if share <= 0.5:
        raise ValueError("share must be above 0.5, so that a condition speaks for one track")
    work_root(plans.sparkSession)
    counts = (
        plans.select(*(clean_text(name).alias(name) for name in CONDITIONS), spelled_track(F.col("subject")).alias("track"))
        .where("track IS NOT NULL").groupBy(*CONDITIONS, "track").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    rules = None
    for length in range(1, longest + 1):
        sets = [list(names) for names in combinations(CONDITIONS, length)]
        set_of = F.expr(" + ".join(f"({1 << i} * (1 - grouping({name})))" for i, name in enumerate(CONDITIONS)))
        met = (
            counts.groupingSets([[F.col(name) for name in (*names, "track")] for names in sets], *CONDITIONS, "track")
            .agg(F.sum("n").alias("n"), set_of.alias("columns"))
            # A null is no value to set a condition on.
            .where(F.expr(" + ".join(f"if({name} IS NULL, 0, {1 << i})" for i, name in enumerate(CONDITIONS))) == F.col("columns"))
            .groupBy(*CONDITIONS).agg(F.sum("n").alias("n_rows"), F.max(F.struct("n", "track")).alias("leading"))
            .where(F.col("n_rows") >= least_rows).checkpoint()
        )
        found = met.select(*CONDITIONS, "leading.track", "n_rows", (F.col("leading.n") / F.col("n_rows")).alias("share")).where(F.col("share") >= share)
        if rules is not None:
            shorter = F.array(*(
                F.struct(*(F.col(name) if name in names else F.lit(None).cast("string").alias(name) for name in CONDITIONS))
                for size in range(1, length) for names in combinations(CONDITIONS, size)
            ))
            # Of a longer condition's columns any may be taken away; those of the others are null already.
            wider = found.withColumn("wider", F.explode(F.array_distinct(shorter))).select(
                *CONDITIONS, "track", *(F.col(f"wider.{name}").alias(f"wide_{name}") for name in CONDITIONS)
            )
            known = rules.select(*(F.col(name).alias(f"wide_{name}") for name in CONDITIONS), "track")
            names = [f"wide_{name}" for name in CONDITIONS]
            narrowed = wider.alias("a").join(known.alias("b"), _matches("a", "b", [*names, "track"]), "left_semi").select(*CONDITIONS).distinct()
            found = found.alias("a").join(narrowed.alias("b"), _matches("a", "b", CONDITIONS), "left_anti")
            found = rules.unionByName(found)
        rules = found.checkpoint()
        if length == 1:
            for name in CONDITIONS:
                frequent = met.where(F.col(name).isNotNull()).select(F.col(name).alias("frequent"))
                counts = counts.join(frequent, F.col(name) == F.col("frequent"), "left").withColumn(name, F.col("frequent")).drop("frequent")
            counts = counts.groupBy(*CONDITIONS, "track").agg(F.sum("n").alias("n")).checkpoint()
    return rules


_TRACK = "CASE trim(subject, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) WHEN '理科' THEN '理工' WHEN '文科' THEN '文史' ELSE trim(subject, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END"
_CLEAN = "nullif(nullif(trim({0}, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), ''), 'None') AS {0}"
_SETS = [names for size in (1, 2, 3) for names in combinations(CONDITIONS, size)]

TRACK_RULES_SQL = f"""
WITH plans AS (SELECT {", ".join(_CLEAN.format(name) for name in CONDITIONS)}, {_TRACK} AS track FROM regional_plans
               WHERE {_TRACK} IN ('理工', '文史', '综合', '艺术类', '体育类')),
met AS ({" UNION ALL ".join(
    f"SELECT {', '.join(name if name in names else f'NULL::VARCHAR AS {name}' for name in CONDITIONS)}, track, count(*) AS n, sum(count(*)) OVER (PARTITION BY {', '.join(names)}) AS n_rows "
    f"FROM plans WHERE {' AND '.join(f'{name} IS NOT NULL' for name in names)} GROUP BY {', '.join(names)}, track"
    for names in _SETS)}),
rules AS (SELECT {", ".join(CONDITIONS)}, track, n_rows::BIGINT AS n_rows, n / n_rows AS share FROM met WHERE n_rows >= 50 AND n / n_rows >= 0.9)
SELECT * FROM rules long WHERE NOT EXISTS (
    SELECT 1 FROM rules short WHERE short.track = long.track AND {" AND ".join(f"(short.{name} IS NULL OR short.{name} = long.{name})" for name in CONDITIONS)}
    AND ({" OR ".join(f"(short.{name} IS NULL AND long.{name} IS NOT NULL)" for name in CONDITIONS)}))
"""
