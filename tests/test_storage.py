"""Stored tables, report files, warehouse text and JDBC round trips on small built rows.

Province and university names are invented for the test.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import functions as F

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
DERBY_READ = {**DERBY, "pushDownPredicate": "false"}


def _namespace() -> tuple[str, str]:
    return f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="ns-")


def test_loading_the_same_lines_twice_appends_twice(spark):
    from seatlake.plans.loading import load_plan_lines

    ns, where = _namespace()
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{where}'")
    line = "\t".join(["v"] * 17 + ["\\N"])
    lines = spark.createDataFrame([(1, "f", line), (2, "f", "")], "line_id bigint, file_name string, line string")
    load_plan_lines(spark, lines, ns, "fact")
    table = load_plan_lines(spark, lines, ns, "fact")
    assert table.count() == 4
    assert all(t == "string" for _, t in table.dtypes)
    assert table.where(F.col("unicode").isNull() & (F.col("id") == "v")).count() == 2


def test_plan_files_load_into_the_fact(spark):
    from seatlake.plans.loading import load_plan_lines, read_plan_files

    folder = tempfile.mkdtemp(prefix="plans-")
    good = "\t".join(["1", "\\N", "系", "11", "甲省", "理工", "工学", "080101K", "4", "本科一批", "正常", "普通类",
                      "2021", "本科", '力学"实验"', " 5", "A大学", "10001"])
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write(good + "\n\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("short\tline\n")
    lines = read_plan_files(spark, folder)
    assert sorted(r.file_name for r in lines.collect()) == ["a.txt", "a.txt", "b.txt"]
    ns, where = _namespace()
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{where}'")
    fact = load_plan_lines(spark, lines, ns, "fact")
    row = fact.where(F.col("id") == "1").first()
    assert row.sid is None and row.plan == " 5" and row.profess == '力学"实验"' and row.unicode == "10001"
    assert fact.count() == 3


def test_missing_lists_read_as_empty(spark):
    from seatlake.plans.loading import read_lookup_lists

    folder = tempfile.mkdtemp(prefix="lists-")
    # Two list entries made up for the test; the other lists are absent.
    spark.createDataFrame([("甲大学",), ("甲大学 ",)], "uni_name string").write.parquet(os.path.join(folder, "list_985.parquet"))
    got = sorted(tuple(r) for r in read_lookup_lists(spark, folder).collect())
    assert got == [("list_985", None, "甲大学"), ("list_985", None, "甲大学 ")]


def test_report_file_reads_back_as_the_report(spark):
    from seatlake.plans import jobs
    from tests.conftest import assert_same_rows, data_dir

    lines = [r.line for r in jobs.write_report_csv(spark, data_dir("odd")).collect()]
    parsed = []
    for line in lines:
        name, seats, share = line.rsplit(",", 2)
        assert "E" not in share and (share == "NULL" or len(share.split(".")[1]) == 20)
        assert seats == "NULL" or "." not in seats
        parsed.append((name, None if seats == "NULL" else float(seats), None if share == "NULL" else float(share)))
    expected = [tuple(r) for r in jobs.share_985(spark, data_dir("odd")).collect()]
    assert_same_rows(parsed, expected)
