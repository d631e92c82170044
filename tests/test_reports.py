"""Reports on a small hand-built ledger, with the expected figures written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.operators import reports as R

LEDGER_SCHEMA = (
    "id bigint, account_id bigint, date date, merchant string, description string, category string, subcategory string, "
    "my_paid decimal(18,2), my_owed decimal(18,2), notes string, is_refund boolean, feed_id bigint, deleted_at timestamp, "
    "split_type string"
)


def _row(i, acct, day, owed, paid="0.00", desc="Shop", cat="Food and drink", sub="Groceries", refund=False, feed=True, deleted=None, notes=None, split="self"):
    return (
        i, acct, day, desc, desc, cat, sub,
        None if paid is None else D(paid), None if owed is None else D(owed), notes, refund,
        1000 + i if feed else None, deleted, split,
    )


def _ledger(spark):
    rows = [
        _row(1, 1, dt.date(2025, 1, 3), "100.00"),
        _row(2, 1, dt.date(2025, 1, 20), "50.00"),
        _row(3, 1, dt.date(2025, 2, 11), "300.00", paid="300.00", cat="Transportation", sub="Taxi", split="partner"),
        _row(4, 1, dt.date(2025, 4, 1), "90.00"),
        # A refund that was only paid: it becomes 30.00 owed back.
        _row(5, 1, dt.date(2025, 4, 9), "0.00", paid="30.00", desc="Shop refund", refund=True),
        # Left out of every report: deleted, not feed-linked, a settlement payment, another year.
        _row(6, 1, dt.date(2025, 5, 1), "999.00", deleted=dt.datetime(2025, 6, 1)),
        _row(7, 1, dt.date(2025, 5, 2), "999.00", feed=False),
        _row(8, 1, dt.date(2025, 5, 3), "999.00", desc=" Payment ", cat="Uncategorized", sub="General"),
        _row(9, 1, dt.date(2024, 12, 31), "999.00"),
        # Legacy row: shares only in the notes.
        _row(10, 2, dt.date(2025, 3, 5), None, paid=None, notes="Imported from feed | Paid: $1,200.00 | Owe: $400.00 | With: Al, Bo"),
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_analysis_base_filters_and_signs(spark):
    base = R.analysis_base(_ledger(spark), 2025)
    got = {r.id: (r.paid, r.owed, r.net) for r in base.collect()}
    assert set(got) == {1, 2, 3, 4, 5, 10}
    assert got[5] == (D("0.00"), D("-30.00"), D("30.00"))
    assert got[10] == (D("1200.00"), D("400.00"), D("800.00"))


def test_monthly_summary_and_trends(spark):
    summary = R.monthly_summary(R.analysis_base(_ledger(spark), 2025)).where("account_id = 1").orderBy("year_month")
    rows = [(r.year_month, r.total_spent_net, r.avg_transaction, r.transaction_count, r.cumulative_spending, r.mom_change) for r in summary.collect()]
    assert rows == [
        ("2025-01", D("150.00"), D("75.00"), 2, D("150.00"), 0.0),
        ("2025-02", D("300.00"), D("300.00"), 1, D("450.00"), 100.0),
        ("2025-04", D("60.00"), D("30.00"), 2, D("510.00"), -80.0),
    ]
    trends = R.monthly_trends(summary).orderBy("year_month").collect()
    assert [(r.three_month_avg, r.ytd_avg) for r in trends] == [(D("150.00"), D("150.00")), (D("225.00"), D("225.00")), (D("170.00"), D("170.00"))]


def test_change_from_a_zero_month_is_null(spark):
    rows = [_row(1, 1, dt.date(2025, 1, 3), "0.00"), _row(2, 1, dt.date(2025, 2, 3), "10.00"), _row(3, 1, dt.date(2025, 3, 3), "0.00")]
    s = R.monthly_summary(R.analysis_base(spark.createDataFrame(rows, LEDGER_SCHEMA), 2025)).orderBy("year_month")
    assert [r.mom_change for r in s.collect()] == [0.0, None, -100.0]


def test_category_breakdown_total_row(spark):
    b = R.category_breakdown(R.analysis_base(_ledger(spark), 2025)).where("account_id = 1").orderBy("position").collect()
    assert [(r.category, r.total, r["count"], r.percent, r.position) for r in b] == [
        ("Transportation", D("300.00"), 1, D("58.82"), 1),
        ("Food and drink", D("210.00"), 4, D("41.18"), 2),
        ("TOTAL", D("510.00"), 5, D("100.00"), 3),
    ]
    assert b[2].average == D("102.00")


def test_category_month_pivot_has_twelve_months(spark):
    p = R.category_month_pivot(R.analysis_base(_ledger(spark), 2025)).where("account_id = 1")
    total = p.where(F.col("category") == "TOTAL").first()
    assert total.jan == D("-150.00") and total.feb == D("0.00") and total.apr == D("-60.00") and total.dec == D("0.00")
    assert total.total == D("-210.00")


def test_budget_vs_actual_outer_join(spark):
    budgets = spark.createDataFrame(
        [(1, 2025, "Food and drink - Groceries ", D("100.00")), (1, 2025, "Life - Gifts", D("50.00")), (1, 2024, "Life - Gifts", D("9.00"))],
        "account_id bigint, year int, category string, budget decimal(18,2)",
    )
    base = R.analysis_rows(_ledger(spark), [2025])
    out = R.budget_vs_actual(base, budgets, 2025).where("account_id = 1").orderBy("position").collect()
    got = [(r.category, r.actual, r.budget, r.variance, r.percent_used, r.status) for r in out]
    assert got == [
        ("Transportation - Taxi", D("0.00"), D("0.00"), D("0.00"), D("0.00"), "Under Budget"),
        ("Life - Gifts", D("0.00"), D("50.00"), D("-50.00"), D("0.00"), "Under Budget"),
        ("Food and drink - Groceries", D("-210.00"), D("100.00"), D("-310.00"), D("-210.00"), "Under Budget"),
        ("TOTAL", D("-210.00"), D("150.00"), D("-360.00"), D("-140.00"), "Under Budget"),
    ]


def test_upsert_published_rewrites_only_changed_months(spark):
    summary = R.monthly_summary(R.analysis_base(_ledger(spark), 2025)).where("account_id = 1")
    old_ts = dt.datetime(2025, 1, 1)
    run_ts = dt.datetime(2026, 1, 1)
    same = summary.where("year_month = '2025-01'").withColumns(
        {"written": F.lit(True), "calculated_at": F.lit(old_ts), "updated_at": F.lit(old_ts)}
    )
    stale = summary.where("year_month = '2025-02'").withColumns(
        {"total_paid": F.lit(D("1.00")).cast("decimal(18,2)"), "written": F.lit(True), "calculated_at": F.lit(old_ts), "updated_at": F.lit(old_ts)}
    )
    published = same.unionByName(same).unionByName(stale).select(*R.PUBLISHED_COLUMNS)
    out = {r.year_month: r for r in R.upsert_published(published, summary, 2025, run_ts).collect()}
    assert out["2025-01"].updated_at == old_ts and out["2025-01"].calculated_at == old_ts
    assert out["2025-02"].updated_at == run_ts and out["2025-02"].total_paid == D("300.00")
    assert out["2025-04"].calculated_at == run_ts and all(r.written for r in out.values())
    again = R.upsert_published(R.upsert_published(published, summary, 2025, run_ts), summary, 2025, dt.datetime(2027, 1, 1))
    assert {r.year_month: r.updated_at for r in again.collect()} == {k: v.updated_at for k, v in out.items()}
