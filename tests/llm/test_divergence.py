"""Differences between sources against SQL and on odd rows."""

import duckdb
import numpy as np
import pytest

from seatlake.llm import divergence
from seatlake.llm.jobs import source_differences
from tests.conftest import data_dir


def in_sql(path, sql=divergence.SOURCE_DIVERGENCE_SQL):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(sql).fetchall(), key=str)


@pytest.mark.parametrize("folder, cells", [("sf0.01", 1 << 18), ("odd", 3000)])
def test_differences_match_sql(spark, monkeypatch, folder, cells):
    monkeypatch.setattr(divergence, "SLICE_CELLS", cells)
    got = sorted((tuple(row) for row in source_differences(spark, data_dir(folder)).collect()), key=str)
    assert got == in_sql(f"{data_dir(folder)}/documents.parquet")


def test_odd_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "docs"))
    got = sorted((tuple(row) for row in divergence.source_divergence(odd_docs, 1).collect()), key=str)
    assert got == in_sql(tmp_path / "docs/*.parquet", divergence.SOURCE_DIVERGENCE_SQL.replace(">= 30", ">= 1"))
    assert {row[2] for row in got} == {"pair", "term"}
    assert divergence.source_divergence(odd_docs.limit(0)).collect() == []


def test_shares_are_exact():
    parts, whole = np.array([1, 7, 10**14 + 1, 8 * 10**15]), 8 * 10**15
    assert divergence.billionths(parts, whole).tolist() == [10**9 * part // whole for part in parts.tolist()]


def test_runs_cluster_equal_counts():
    counts = np.random.default_rng(1).integers(0, 2, (1000, 4))
    assert sorted(len(starts) for starts in divergence.run_starts(counts)) == [2, 4, 8, 16]
