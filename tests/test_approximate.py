"""Approximate aggregates against exact answers computed from the same tables."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import clean_merchant
from tallyspark.operators.statements import bank_of, conform
from tallyspark.plans import reports, statements
from tallyspark.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    import os

    return os.path.join(data_root, "sf0.01")


def _raw(c=None):
    bank = bank_of(F.col("source_file"))
    return F.when(bank == "bofa", F.col("payee")).when(bank == "amex", F.col("description")).otherwise(
        F.coalesce(F.col("description"), F.col("payee"))
    )


def test_distinct_merchants_within_five_percent(spark, tables):
    lines = Tables(spark, tables).statement_lines
    exact = {
        r.account_id: r.n
        for r in lines.groupBy("account_id").agg(F.countDistinct(clean_merchant(_raw())).alias("n")).collect()
    }
    approx = {r.account_id: r.merchants for r in statements.distinct_merchants_approx(spark, tables).collect()}
    assert set(approx) == set(exact)
    for a, n in exact.items():
        assert abs(approx[a] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_one_percent_merchant(spark, tables):
    c = conform(Tables(spark, tables).statement_lines, 2025)
    n = c.count()
    counts = {r.m: r.k for r in c.groupBy(clean_merchant(F.col("description")).alias("m")).agg(F.count("*").alias("k")).collect() if r.m}
    got = {r.merchant: r.lines for r in statements.heavy_hitter_merchants(spark, tables).collect()}
    assert {m for m, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.009 * n and abs(k - counts[m]) <= 0.001 * n for m, k in got.items())


def test_quantiles_within_one_percent_of_rank(spark, tables):
    base = reports.analysis_base(spark, tables).where(F.col("owed") > 0)
    values = {}
    for r in base.select("category", "owed").collect():
        values.setdefault(r.category, []).append(r.owed)
    out = reports.amount_quantiles_by_category(spark, tables).collect()
    assert {r.category for r in out} == set(values)
    for r in out:
        v = sorted(values[r.category])
        size = len(v)
        assert r.rows == size
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            target = q * size
            assert got in v and (hi >= target - 0.01 * size - 1) and (lo <= target + 0.01 * size)
