"""Physical plans: filters and projections reach the scan, rankings avoid a full sort,
no Python runs in the reports, and nothing pairs all rows with all rows."""

from __future__ import annotations

import pytest

from seatlake.plans import jobs
from tests.conftest import data_dir

REPORTS = [
    "seats_by_source",
    "top_majors",
    "bottom_majors",
    "seats_by_province",
    "top_universities",
    "liberal_arts_seats",
    "share_985",
    "share_211",
    "admission_ratio",
    "seats_rollup",
    "top_majors_by_province",
    "tier_seats_by_province",
    "latest_plan_version",
    "duplicate_record_ids",
    "seats_by_year_track",
    "university_major_count",
    "major_offer_breadth",
    "new_majors_by_year",
    "plan_revisions",
    "province_year_seats",
    "seat_forecast",
    "local_admission_share",
    "vocational_share_by_province",
    "null_profile",
    "clean_admissions",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_majors(spark, data_dir("sf0.001")))


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.liberal_arts_seats(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(subject), EqualTo(subject,文史)]" in text
    assert "ReadSchema: struct<subject:string,plan:string>" in text


def test_per_group_rank_limits_before_shuffle(spark):
    text = plan_text(jobs.top_universities_by_province(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_sorted_pairs_split_a_hot_pair(spark):
    from pyspark.sql import functions as F

    from seatlake.plans import reports

    # A third of the rows share one (code, name) pair.
    rows = [("010101", "哲学")] * 3000 + [(f"{i:06d}", f"n{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "major_code string, profess string").repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = reports.major_name_pairs(df)
        sizes = [r["count"] for r in out.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()]
        ordered = [(r.m_code, r.m_name) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 0.5 * sum(sizes)
    assert ordered == sorted(ordered)


def test_latest_versions_are_matched_without_broadcast_or_sort(spark):
    text = plan_text(jobs.latest_plan_version(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" not in text and "Sort" not in text


def test_current_records_move_whole_rows_once(spark):
    from seatlake.plans import quality
    from seatlake.sources.tables import read_admissions

    text = plan_text(quality.current_records(read_admissions(spark, data_dir("sf0.001"))))
    # Whole rows, the newest version per id, and that again to meet the rows.
    assert text.count("Exchange") == 3 and "BroadcastExchange" not in text


def test_merged_records_lie_by_bucket(spark):
    from pyspark.sql import functions as F

    from seatlake.operators.dedupe import bucket_of, merge_latest

    rows = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("version"))
    merged = merge_latest(rows, rows.withColumn("version", F.lit(2)), "id", "version", buckets=4)
    placed = merged.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(bucket_of("id", 4)).alias("n"), F.count("*").alias("rows"))
    found = placed.collect()
    assert {row.n for row in found} == {1} and sum(row.rows for row in found) == 2000


@pytest.mark.parametrize("name", ["exact_distinct", "row_repeat_counts"])
def test_a_task_holds_few_distinct_rows(spark, name):
    from pyspark.sql import functions as F

    from seatlake.operators import dedupe

    rows = spark.range(20_000).select("id", F.lit("text").alias("text"))
    found = getattr(dedupe, name)(rows.union(rows))
    sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1_000
