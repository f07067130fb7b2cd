"""How far the word use of each source differs from the other sources of its language.

Every term that at least ``MIN_DOCS`` documents of a language hold has a smoothed
share in each source and in the language as a whole, in billionths and exact. Two
sources are as far apart as their shares over the whole vocabulary differ.

Sources are compared as run-length columns. The vocabulary is dealt into slices by
hash. Within a slice the terms are reordered so that equal counts lie together
(by the fullest source first, then the next), and each source becomes a short list of
runs: most terms are rare, so most of a column is a few long runs of 0, 1, 2. For a
pair of sources the boundaries of their runs are merged, and each difference counts
times the length of the merged run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import written
from seatlake.llm.words import LETTERS_ONLY

#: Documents of a language that must hold a term.
MIN_DOCS = 30
#: Added to every count, so that a term unseen in a source has a share above 0.
SMOOTHING = 5
#: Terms listed for a source.
TOP_TERMS = 50
#: Counts (terms x sources) of a slice, about.
SLICE_CELLS = 1 << 18
#: Entries that a task counts before it passes them on.
HELD_TERMS = 500_000

#: The same result in SQL (DuckDB), over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms,
           row_number() OVER () AS row
    FROM documents
), said AS (
    SELECT row, lang, source, unnest(terms) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS n FROM said GROUP BY lang, term HAVING count(DISTINCT row) >= 30
), sizes AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM vocabulary GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM said JOIN vocabulary USING (lang, term) GROUP BY ALL
), spoken AS (
    SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source
), shares AS (
    SELECT g.lang, g.source, w.term, coalesce(c.n, 0) AS n,
           1 + (1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT) // (coalesce(t.total, 0) + 5 * s.v) AS p,
           1 + (1000000000 * (w.n + 5)::HUGEINT) // (s.total + 5 * s.v) AS q
    FROM groups g JOIN vocabulary w USING (lang) JOIN sizes s USING (lang)
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = w.term
    LEFT JOIN spoken t ON t.lang = g.lang AND t.source = g.source
), apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source; the term '' counts all documents."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (said, docs) in held.items():
            yield pa.record_batch({
                "lang": pa.repeat(pa.scalar(lang), len(docs)), "source": pa.repeat(pa.scalar(source), len(docs)),
                "term": pa.array(docs.keys(), pa.binary()), "n": pa.array(map(said.__getitem__, docs), pa.int64()), "docs": pa.array(docs.values(), pa.int64()),
            })
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
            said, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().translate(LETTERS_ONLY).split()
            said.update(terms)
            docs.update(set(terms))
            docs[b""] += 1
        if sum(len(docs) for _, docs in held.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def billionths(part: np.ndarray, whole: int) -> np.ndarray:
    """``floor(10**9 * part / whole)`` by long division, exact for a ``whole`` below 9 * 10**15."""
    share = np.zeros(len(part), np.int64)
    for _ in range(3):
        more, part = np.divmod(part * 1000, whole)
        share = share * 1000 + more
    return share


def run_starts(counts: np.ndarray) -> list[np.ndarray]:
    """Where the runs of equal counts start in each column, after clustering the rows (terms) by the fullest columns."""
    fullest = np.argsort((counts > 0).sum(0), kind="stable")
    counts[:] = counts[np.lexsort(counts.T[fullest])]
    return [np.flatnonzero(np.diff(column, prepend=-1)) for column in counts.T]


def _compare_sources(group: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one slice of a vocabulary, and the slice's leading terms of each source.

    A row without a term stands for a source: ``n`` are its words and ``said`` those
    of the language, kept terms only, and ``terms`` is the size of the whole vocabulary.
    """
    rows = group.to_pandas()
    sources = rows[rows["term"].isna()].sort_values("source").reset_index(drop=True)
    rows = rows[rows["term"].notna()]
    names, smoothing = sources["source"].to_numpy(), SMOOTHING * int(sources["terms"][0])
    wholes = [int(n) + smoothing for n in sources["n"]]
    codes, terms = rows["term"].factorize(sort=True)
    counts = np.zeros((len(terms), len(names)), np.int64)
    counts[codes, np.searchsorted(names, rows["source"].to_numpy())] = rows["n"]
    found: list[tuple[str, str, bytes, int]] = []

    if len(terms):
        said = np.zeros(len(terms), np.int64)
        said[codes] = rows["said"]
        usual = billionths(said + SMOOTHING, int(sources["said"][0]) + smoothing)
        for name, count, whole in zip(names, counts.T, wholes):
            more = np.where(count > 0, billionths(count + SMOOTHING, whole) - usual, 0)
            leading = np.argsort(-more, kind="stable")[:TOP_TERMS]
            found += [(name, "term", terms[i], int(more[i])) for i in leading if more[i] > 0]

    starts = run_starts(counts)
    shares = [billionths(counts[at, i] + SMOOTHING, wholes[i]) for i, at in enumerate(starts)]
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            merged = np.union1d(starts[i], starts[j])
            one, two = (shares[k][np.searchsorted(starts[k], merged, side="right") - 1] for k in (i, j))
            apart = np.abs(one - two) * np.diff(merged, append=len(terms))
            found.append((names[i], "pair", names[j].encode(), int(apart.sum())))
    source, part, item, value = zip(*found) if found else [()] * 4
    return pa.table({
        "lang": pa.repeat(group["lang"][0], len(found)), "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
        "item": pa.array(item, pa.binary()), "value": pa.array(value, pa.int64()),
    })


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur.

    ``part`` = ``pair``: every other source of the language, farthest first.
    ``part`` = ``term``: the up to ``TOP_TERMS`` terms that the source uses more
    than its language does, by how much.

    Null texts, languages and sources count as ''. Terms are runs of letters, A-Z
    lower-cased, every character beyond ASCII being a letter. Repeated rows count each.
    A language without kept terms has pairs of value 0. Other columns are not read.
    """
    told = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = written(
        told.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term-counts",
    )
    vocabulary = counted.where("term != X''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("said")).where(F.col("docs") >= min_docs)
    kept = written(counted.drop("docs").join(vocabulary.drop("docs"), ["lang", "term"]), "kept-terms")

    sizes = (
        kept.groupBy("lang", "term").agg(F.first("said").alias("said"))
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("said").alias("said"))
    )
    slices = F.ceil(F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang")) / SLICE_CELLS)
    sources = written(
        counted.where("term = X''").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
        .withColumn("slices", F.greatest(slices, F.lit(1))),
        "sources",
    )
    # Every slice hears of every source, also of those without any of its terms.
    heads = sources.withColumn("term", F.lit(None).cast("binary")).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    cells = kept.join(sources.select("lang", "slices").distinct(), "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
    found = (
        heads.drop("slices").unionByName(cells.drop("slices"), allowMissingColumns=True)
        .groupBy("lang", "slice").applyInArrow(_compare_sources, "lang string, source string, part string, item binary, value long")
        .groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    )
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    ways = F.explode(F.when(F.col("part") == "pair", both).otherwise(F.slice(both, 1, 1))).alias("way")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.select("lang", "part", "value", ways).select("lang", "way.source", "part", "way.item", "value")
        .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    )
