"""Record merges, incremental loads and streaming restarts on small built inputs.

Record values are invented for the test.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatlake.plans import jobs, loading, quality
from seatlake.schema import FACT_SCHEMA
from seatlake.sources import records
from seatlake.sources.records import read_records, upsert_records, write_records
from tests.conftest import assert_same_rows


def _fact(spark, rows):
    data = []
    for rid, city, plan, day in rows:
        row = {f.name: None for f in FACT_SCHEMA.fields}
        row.update(id=rid, city=city, plan=plan, subject="理工", fetched_at=datetime.datetime(2021, 7, day))
        data.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_upsert_replaces_newer_inserts_new_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rec-"), "t")
    stored = _fact(spark, [("1", "甲", "5", 1), ("2", "乙", "6", 1), ("3", "丙", "7", 5)])
    batch = _fact(spark, [("1", "甲", "9", 3), ("3", "丙", "1", 2), ("4", "丁", "2", 4), ("4", "丁", "2", 4)])
    write_records(stored, path, "id", 4)
    once = sorted((r.id, r.plan) for r in upsert_records(spark, batch, path, "id", "fetched_at", 4).collect())
    assert once == [("1", "9"), ("2", "6"), ("3", "7"), ("4", "2")]
    twice = sorted((r.id, r.plan) for r in upsert_records(spark, batch, path, "id", "fetched_at", 4).collect())
    assert twice == once
    assert read_records(spark, path).count() == 4


def test_interrupted_upsert_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="rec-"), "t")
    write_records(_fact(spark, [("1", "甲", "5", 1), ("2", "乙", "6", 1), ("3", "丙", "7", 1)]), path, "id", 2)
    batch = _fact(spark, [("1", "甲", "9", 3), ("4", "丁", "2", 4)])

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(records, "_switch", stop)
        with pytest.raises(RuntimeError):
            upsert_records(spark, batch, path, "id", "fetched_at", 2)
    assert sorted((r.id, r.plan) for r in read_records(spark, path).collect()) == [("1", "5"), ("2", "6"), ("3", "7")]
    merged = upsert_records(spark, batch, path, "id", "fetched_at", 2)
    assert sorted((r.id, r.plan) for r in merged.collect()) == [("1", "9"), ("2", "6"), ("3", "7"), ("4", "2")]


def test_latest_version_keeps_distinct_ties(spark):
    rows = [("1", "甲", "5", 2), ("1", "乙", "5", 2), ("1", "甲", "5", 2), ("1", "甲", "4", 1), (None, "甲", "1", 9)]
    fact = _fact(spark, rows)
    got = sorted((r.id, r.city) for r in quality.latest_plan_version(fact).collect())
    assert got == [("1", "乙"), ("1", "甲")]


def test_incremental_load_skips_loaded_files(spark):
    folder = tempfile.mkdtemp(prefix="inc-")
    target, ledger = os.path.join(folder, "fact"), os.path.join(folder, "ledger")
    line = "\t".join(["x"] * 18)
    first = spark.createDataFrame([(1, "f1", line), (2, "f1", "")], "line_id bigint, file_name string, line string")
    both = first.unionByName(spark.createDataFrame([(3, "f2", line)], "line_id bigint, file_name string, line string"))
    assert loading.load_new_files(spark, first, target, ledger).count() == 2
    assert loading.load_new_files(spark, both, target, ledger).count() == 3
    got = loading.load_new_files(spark, both, target, ledger)
    assert sorted(r.line_id for r in got.collect()) == [1, 2, 3]
    assert got.where(F.col("line_id") == 2).first().id == ""


def _arrive(folder, df):
    df.repartition(2).write.mode("append").parquet(folder)


def test_routed_fact_splits_clean_and_quarantine(spark):
    fact = _fact(spark, [("1", "甲", "5", 1), ("2", "乙", "x", 1), ("3", "丙", "7", 1)])
    fact = fact.withColumn("uniname", F.when(F.col("id") == "3", None).otherwise(F.lit("U"))).withColumn(
        "major_code", F.lit("010101")
    )
    path = os.path.join(tempfile.mkdtemp(prefix="route-"), "t")
    quality.route_bad_plans(fact, path)
    assert sorted(r.id for r in quality.read_clean(spark, path).collect()) == ["1"]
    bad = sorted((r.id, r.reason) for r in quality.read_quarantine(spark, path).collect())
    assert bad == [("2", "plan"), ("3", "university")]


def test_streams_read_tables_of_one_file_or_of_many(spark):
    lines = spark.createDataFrame([(i, "f", "\t".join([str(i)] * 18), datetime.datetime(2021, 7, 1)) for i in range(20)], "line_id long, file_name string, line string, issued_at timestamp_ntz")
    fact = _fact(spark, [(str(i), "甲", "5", 1) for i in range(20)])
    one, many = (tempfile.mkdtemp(prefix=f"{name}-") for name in ("one", "many"))
    for name, rows in (("admission_plans", fact), ("plan_lines", lines.drop("issued_at")), ("plan_deliveries", lines)):
        rows.repartition(3).write.parquet(os.path.join(many, f"{name}.parquet"))
        pq.write_table(rows.toArrow(), os.path.join(one, f"{name}.parquet"), coerce_timestamps="us")
    for job in (jobs.stream_load_plan_files, jobs.stream_seats_by_source, jobs.stream_daily_seats, jobs.stream_dedupe_rows, jobs.stream_current_seats):
        found = job(spark, many)
        assert found.count() > 0
        assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in job(spark, one).collect()])


def test_routing_an_empty_fact_leaves_both_tables_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="route-"), "t")
    quality.route_bad_plans(_fact(spark, []), path)
    assert quality.read_clean(spark, path).count() == quality.read_quarantine(spark, path).count() == 0


def test_latest_version_with_one_hot_record(spark):
    # One record id carries most rows (made-up copies and versions).
    rows = [("1", "甲", "5", 1)] * 2000 + [("1", "甲", "6", 2)] * 1000 + [(str(i), "乙", "1", 1) for i in range(2, 200)]
    got = quality.latest_plan_version(_fact(spark, rows).repartition(8))
    latest = {(r.id, r.plan) for r in got.collect()}
    assert ("1", "6") in latest and ("1", "5") not in latest
    assert got.count() == 199
