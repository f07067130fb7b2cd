"""Queries without a SQL statement, checked against brute-force Python on the odd tables."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from seatlake.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def fact_pd(odd):
    return duck(odd).execute("SELECT * FROM admission_plans").df()


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_major_name_groups(spark, odd, fact_pd):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for code, name in zip(fact_pd.major_code, fact_pd.profess):
        code, name = _none(code), _none(name)
        if code is None or code == "None" or name is None or name == "":
            continue
        parent.setdefault(code, code)
        by_name[name].add(code)
    for codes in by_name.values():
        codes = sorted(codes)
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    expected = []
    for group in members.values():
        gid = min(group, key=lambda s: s.encode("utf-8"))
        expected += [(c, gid, len(group)) for c in group]
    got = rows_of_spark(jobs.major_name_groups(spark, odd))
    assert_same_rows(got, expected)
    assert any(size > 1 for _, _, size in got)


def test_university_name_variants(spark, odd, fact_pd):
    counts = fact_pd.uniname.dropna().value_counts()
    norm = {u: unicodedata.normalize("NFKC", u).strip() for u in counts.index}
    spellings = defaultdict(set)
    for u, n in norm.items():
        spellings[n].add(u)
    expected = [(u, norm[u], int(counts[u])) for u in counts.index if len(spellings[norm[u]]) >= 2]
    got = rows_of_spark(jobs.university_name_variants(spark, odd))
    assert expected
    assert_same_rows(got, expected)


def test_approx_distinct_students_within_five_percent(spark, odd, fact_pd):
    exact = fact_pd.dropna(subset=["city", "sid"]).groupby("city").sid.nunique()
    got = {r.city: r.students_est for r in jobs.approx_distinct_students(spark, odd).collect()}
    assert set(got) == set(exact.index)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


def _seats(series):
    s = series.where(series.notna(), None).astype(object)
    stripped = s.map(lambda v: v.strip(" \t\n\r\f\v") if isinstance(v, str) else v)
    ok = stripped.map(
        lambda v: isinstance(v, str)
        and __import__("re").fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", v) is not None
    )
    return pd.to_numeric(stripped.where(ok, None), errors="coerce")


def test_approx_plan_quantiles_rank_error(spark, odd, fact_pd):
    df = fact_pd.assign(s=_seats(fact_pd.plan)).dropna(subset=["level", "s"])
    got = {r.level: r for r in jobs.approx_plan_quantiles(spark, odd).collect()}
    assert set(got) == set(df.level.unique())
    for level, grp in df.groupby("level"):
        values = grp.s.sort_values().to_numpy()
        n = len(values)
        assert got[level].n_rows == n
        for q, est in [(0.5, got[level].p50), (0.9, got[level].p90)]:
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i in range(n) if values[i] == est]
            assert ranks, est
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_approx_heavy_majors(spark, odd, fact_pd):
    df = fact_pd.assign(s=_seats(fact_pd.plan))
    df = df[df.major_code.notna() & (df.major_code != "None")]
    total = df.s.sum()
    sums = df.groupby("major_code").s.sum()
    got = {r.m_code: r.seats_est for r in jobs.approx_heavy_majors(spark, odd).collect()}
    must = {c for c, v in sums.items() if v >= 0.01 * total}
    assert must and must <= set(got)
    for code, est in got.items():
        assert sums[code] >= 0.005 * total
        assert abs(est - sums[code]) <= 0.005 * total
