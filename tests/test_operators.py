"""Operators on small built rows: distributed running share, top-k per group, heavy hitters, components."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from seatlake.operators.aggregate import top_k_per_group
from seatlake.operators.graph import bipartite_components
from seatlake.operators.ranking import running_share
from seatlake.operators.sketch import heavy_hitters


def test_running_share_matches_sequential(spark):
    rng = random.Random(7)
    rows = [(f"u{i:03d}", rng.choice([None, 0.0, 1.0, 2.0, 5.0, float(rng.randint(1, 50))])) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, v double")
    got = running_share(df, [F.col("v").desc_nulls_last(), F.col("name").asc()], "v", ranges=7).collect()
    pdf = pd.DataFrame(rows, columns=["name", "v"])
    pdf["null"] = pdf.v.isna()
    pdf = pdf.sort_values(["null", "v", "name"], ascending=[True, False, True]).reset_index(drop=True)
    expected_cum = pdf.v.fillna(0).cumsum()
    by_name = {r.name: r for r in got}
    assert len(got) == 300
    for i, row in pdf.iterrows():
        r = by_name[row["name"]]
        assert r.rank == i + 1
        assert abs(r.cum_sum - expected_cum[i]) < 1e-9
        assert r._grand_total == pdf.v.sum()


def test_running_share_all_null_total(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "name string, v double")
    got = sorted((r.name, r.rank, r.cum_sum, r._grand_total) for r in running_share(df, [F.col("name")], "v").collect())
    assert got == [("a", 1, 0.0, None), ("b", 2, 0.0, None)]


def test_top_k_per_group_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("g", "b", 5.0), ("g", "a", 5.0), ("g", "c", None), ("g", "d", 1.0), ("h", "x", None)],
        "g string, k string, v double",
    )
    got = sorted((r.g, r.rank, r.k) for r in top_k_per_group(df, ["g"], "v", ["k"], 3).collect())
    assert got == [("g", 1, "a"), ("g", 2, "b"), ("g", 3, "d"), ("h", 1, "x")]


def test_heavy_hitters_exact_sums(spark):
    rows = [("hot", 40.0)] * 5 + [(f"k{i}", 1.0) for i in range(300)] + [("warm", 30.0)] + [("neg", None)]
    df = spark.createDataFrame(rows, "key string, w double").repartition(5)
    got = {r.key: r.weight_sum for r in heavy_hitters(df, "key", "w", 0.05).collect()}
    assert got == {"hot": 200.0, "warm": 30.0}


def test_bipartite_components_chain(spark):
    edges = spark.createDataFrame(
        [("c5", "n1"), ("c4", "n1"), ("c4", "n2"), ("c3", "n2"), ("c3", "n3"), ("c2", "n3"), ("c9", "n9")],
        "code string, name string",
    )
    got = sorted(tuple(r) for r in bipartite_components(edges, "code", "name").collect())
    assert got == [("c2", "c2"), ("c3", "c2"), ("c4", "c2"), ("c5", "c2"), ("c9", "c9")]


def test_scale_conf_sizes_partitions():
    from seatlake.session import scale_conf

    assert scale_conf(100 * 1024**4)["spark.sql.shuffle.partitions"] == "100000"
    assert scale_conf(1024**4)["spark.sql.shuffle.partitions"] == "4096"
    assert scale_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"


def test_bipartite_components_long_chain(spark):
    n = 40
    edges = [(f"c{i:03d}", f"n{i:03d}") for i in range(n)] + [(f"c{i + 1:03d}", f"n{i:03d}") for i in range(n - 1)]
    df = spark.createDataFrame(edges, "code string, name string")
    got = bipartite_components(df, "code", "name", max_rounds=12).collect()
    assert len(got) == n and {r.component for r in got} == {"c000"}


def test_work_folders_live_under_the_checkpoint_dir(spark):
    import os

    from seatlake.session import run_folder, work_root

    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and os.path.dirname(first) == root == os.path.dirname(second)


def test_apply_scale_conf_sets_runtime_settings(spark):
    from seatlake.session import apply_scale_conf, scale_conf

    before = {key: spark.conf.get(key, None) for key in scale_conf(1)}
    try:
        apply_scale_conf(spark, 1024**4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4096"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
