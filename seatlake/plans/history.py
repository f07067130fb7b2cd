"""Plan figures as they were known over time, and stored totals kept up to date from changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatlake.operators.dedupe import exact_distinct
from seatlake.plans.quality import CLEAN_ADMISSIONS_SQL, CURRENT_RECORDS_SQL, clean_admissions
from seatlake.session import work_root
from seatlake.sources.records import read_records, upsert_records, write_records

#: Doubling block lengths, enough for any two dates.
BLOCK_LEVELS = 22


def day_blocks(start: Column, end: Column) -> Column:
    """The days from ``start`` to before ``end`` (numbers from 0) as few aligned blocks: ``level, block``.

    A block of a level covers ``2**level`` days and starts at a multiple of that. A
    span takes two blocks of each level at most, however long it is.
    """
    def at(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1), level)
        first, last = F.ceil(start / length), F.floor(end / length)
        return F.filter(
            F.array(
                F.when((first < last) & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block"))),
                F.when((first < last) & (last % 2 == 1), F.struct(level.alias("level"), (last - 1).alias("block"))),
            ),
            lambda found: found.isNotNull(),
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS)), at))


def plans_as_of(fact: DataFrame) -> DataFrame:
    """Records and seats per source province as known at the end of each day of the collection.

    A version of a record counts from its day to the day before the next version. These
    spans are cut into aligned blocks of days and summed by block and province, so
    a version adds to a few sums instead of one for every day that it was valid. A
    day's figures are the sums of the blocks that hold it.
    """
    work_root(fact.sparkSession)
    collected = clean_admissions(fact).where("id IS NOT NULL").withColumn("day", F.to_date("fetched_at"))
    rows = exact_distinct(collected)
    # At most one version a day counts, which bounds the rows that a record has in the window.
    versions = collected.groupBy("id", "day").agg(F.max("fetched_at").alias("fetched_at")).withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    ).drop("day")
    ends = collected.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).checkpoint()
    start = F.datediff("day", "first_day")
    end = F.datediff(F.coalesce("next_day", F.date_add("last_day", 1)), "first_day")
    blocks = (
        rows.select("id", "fetched_at", "day", "city", "plan").where("city IS NOT NULL").join(versions, ["id", "fetched_at"]).join(F.broadcast(ends))
        .select("city", "plan", F.inline(day_blocks(start, end)))
        .groupBy("level", "block", "city").agg(F.count(F.lit(1)).alias("n_records"), F.sum("plan").alias("sum_plan"))
    )
    days = ends.where("first_day IS NOT NULL").select(F.explode(F.sequence("first_day", "last_day")).alias("day"), "first_day")
    levels = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS)))
    holding = days.withColumn("level", levels).select("day", "level", F.expr("shiftright(datediff(day, first_day), level)").cast("long").alias("block"))
    return blocks.join(holding, ["level", "block"]).groupBy("day", "city").agg(F.sum("n_records").alias("n_records"), F.sum("sum_plan").alias("sum_plan"))


PLANS_AS_OF_SQL = f"""
WITH cleaned AS (SELECT DISTINCT * FROM ({CLEAN_ADMISSIONS_SQL}) WHERE id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM cleaned),
known AS (SELECT day, id, max(fetched_at) AS fetched_at FROM days JOIN cleaned ON fetched_at::DATE <= day GROUP BY day, id)
SELECT day, city, count(*) AS n_records, sum(plan) AS sum_plan FROM known JOIN cleaned USING (id, fetched_at) WHERE city IS NOT NULL GROUP BY day, city
"""

#: Columns that a stored report totals.
REPORTS = ["city", "major_code", "uniname"]
_STORED = "key string, version long, report string, item string, city string, major_code string, uniname string, plan double, n_records long, n_plans long, sum_plan double"


def create_reports(spark: SparkSession, path: str, buckets: int) -> None:
    """Create the empty table at ``path`` that holds current records and the reports over them."""
    write_records(spark.createDataFrame([], _STORED), path, "key", buckets)


def _totals(records: DataFrame, sign: int) -> DataFrame:
    """What records add to (or, with ``sign`` -1, take from) every total that they count in."""
    items = F.inline(F.array(*(F.struct(F.lit(name).alias("report"), F.col(name).alias("item")) for name in REPORTS)))
    return records.select(F.col("n_records").alias("n"), "plan", items).where("item IS NOT NULL").select(
        "report", "item", (sign * F.col("n")).alias("n_records"), (sign * F.when(F.col("plan").isNotNull(), F.col("n")).otherwise(0)).alias("n_plans"),
        (sign * F.coalesce(F.col("plan") * F.col("n"), F.lit(0.0))).alias("sum_plan"),
    )


def refresh_reports(spark: SparkSession, batch: DataFrame, path: str, buckets: int) -> DataFrame:
    """Bring a batch of plan records into the stored reports and return them: ``report, item, n_records, sum_plan``.

    Only records that are new, or newer than the stored ones, change anything, so
    a batch may be repeated or split. A replaced version is taken out of the totals
    it counted in, and only totals that a change touches are written.

    Records and totals lie in one table and change together in one switch: a run
    that is stopped before it leaves both as they were.
    """
    work_root(spark)
    stored = read_records(spark, path)
    before, totals = stored.where("report IS NULL"), stored.where("report IS NOT NULL")
    version = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    collected = clean_admissions(batch).where("id IS NOT NULL")
    named = [F.concat(F.lit("id:"), "id").alias("key"), version.alias("version")]
    rows = exact_distinct(collected).select(*named, *REPORTS, "plan")
    newest = collected.select(*named).groupBy("key").agg(F.max("version").alias("version"))
    known = before.groupBy("key").agg(F.max("version").alias("known"))
    changed = newest.join(known, "key", "left").where("known IS NULL OR version > known").drop("known").checkpoint()
    arrived = rows.join(changed, ["key", "version"]).groupBy("key", "version", *REPORTS, "plan").agg(F.count(F.lit(1)).alias("n_records")).checkpoint()
    replaced = before.join(changed.select("key"), "key", "left_semi")

    keys, sums = ["report", "item"], ["n_records", "n_plans", "sum_plan"]
    changes = _totals(arrived, 1).unionByName(_totals(replaced, -1)).groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))
    old = totals.select(*keys, F.col("version").alias("old_version"), *(F.col(name).alias(f"old_{name}") for name in sums))
    renewed = changes.join(old, keys, "left").select(
        F.concat_ws(":", *keys).alias("key"), (F.coalesce("old_version", F.lit(0)) + 1).alias("version"), *keys,
        *((F.col(name) + F.coalesce(f"old_{name}", F.lit(0))).alias(name) for name in sums),
    )
    upsert_records(spark, stored.limit(0).unionByName(arrived, allowMissingColumns=True).unionByName(renewed, allowMissingColumns=True), path, "key", "version", buckets)
    return read_reports(spark, path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored reports; items without current records have no row."""
    found = read_records(spark, path).where("report IS NOT NULL AND n_records > 0")
    return found.select("report", "item", "n_records", F.when(F.col("n_plans") > 0, F.col("sum_plan")).alias("sum_plan"))


STORED_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {name} AS item, count(*) AS n_records, sum(plan) AS sum_plan FROM ({CURRENT_RECORDS_SQL}) WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in REPORTS
)
