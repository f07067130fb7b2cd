"""Sharding, mixing and the document pipeline."""

from itertools import combinations

import corpus_pipeline
from pyspark.sql import functions as F

from seatlake.llm import mixing, sharding
from seatlake.llm.tables import word_count
from tests.conftest import data_dir
from tests.llm.conftest import passage


def test_cuts_are_minimax():
    sizes = [5, 1, 9, 2, 2, 7, 3, 3]
    for shards in (1, 2, 3, 4):
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)))) for n in range(shards) for cut in combinations(range(1, len(sizes)), n)
        )
        ends = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
        assert sharding.smallest_capacity(ends, 0, shards) == best


def test_an_oversized_group_does_not_loosen_the_others():
    cuts = sharding.cut_groups([1] * 30 + [100] + [1] * 30, 4)
    assert list(cuts.alone) == [30]
    assert len(cuts.starts) == 3 and [b - a for a, b in zip(cuts.starts, cuts.starts[1:])] == [20, 21]


def test_slots_are_gapless_and_copies_stay_together(spark, odd_docs):
    rows = sharding.shard_slots(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.law for r in rows} == {"bytes"}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    assert {r["size"] for r in rows if r.doc_id in (3, 4)} == {1}
    assert sharding.shard_slots(odd_docs.limit(0)).count() == 0
    assert sharding.shard_documents(odd_docs).columns == [*odd_docs.columns, "shard"]


def test_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 400)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3,750 words by weights 5, 2, 1, 5: a and null stop at twice their size, then b.
    assert got == {"a": 200, None: 800, "b": 1833.3333333333333, "c": 916.6666666666666}


def test_mix_meets_its_targets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == docs.count() and all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    for target in {(r.source_size, r.target) for r in rows}:
        own = [r for r in rows if (r.source_size, r.target) == target]
        assert abs(sum(r.taken for r in own) - target[1]) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sizes(docs.repartition(7)).collect()))


def test_mixed_rows_keep_their_columns(spark, odd_docs):
    mixed = mixing.mix_documents(odd_docs)
    taken = mixing.mix_sizes(odd_docs).agg(F.sum("taken")).first()[0]
    assert mixed.schema == odd_docs.schema
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == taken
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(i % 40 if i % 3 else None, "w " * (i % 17 + 1), "ab"[i % 2]) for i in range(300)], "doc_id long, text string, source string")
    decided = mixing.mix_sizes(docs).agg(F.sum("taken")).first()[0]
    delivered = [sorted(map(tuple, mixing.mix_documents(rows).collect()), key=str) for rows in (docs, docs.repartition(5))]
    assert sum(len(text.split()) for _, text, _ in delivered[0]) == decided and delivered[0] == delivered[1]


def test_pipeline_on_odd_rows_and_empty_tables(spark, odd_docs, tmp_path):
    # Made-up labels and benchmark items; the item stands in document 9.
    labels = spark.createDataFrame([(1, 0), (2, None), (4, 0), (None, 1), (9, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, passage(3)), (None, None), (2, "")], "item_id long, text string")
    for name, tables in (("odd", (odd_docs, labels, items)), ("bare", (odd_docs, labels.limit(0), items.limit(0))), ("empty", (odd_docs.limit(0), labels, items))):
        for table, rows in zip(("documents", "labels", "benchmark"), tables):
            rows.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        got = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        texts = [r.text for r in got.collect()]
        assert got.columns == [*odd_docs.columns, "shard"]
        # One copy of the passage, longer by a word, stays in the mix at most; the contaminated document goes.
        assert (passage(3) in texts) <= (name == "bare") and len({t for t in texts if t and t.startswith(passage(1))}) <= 1
        assert bool(texts) == (name != "empty")


def test_pipeline_keeps_clean_documents_once(spark):
    folder = data_dir("sf0.001")
    got = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert got.columns == [*docs.columns, "shard"]
    assert 0 < got.select("doc_id").distinct().count() <= docs.count()
    assert got.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
