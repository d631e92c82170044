"""Report jobs: each reads the ledger tables under ``tables_dir`` and returns one report.

The default year is 2025, the last complete year of the sample data; every job takes
``year`` as a parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reports as R
from tallyspark.operators.recurring import recurring_charges as recurring
from tallyspark.sources.tables import Tables

DEFAULT_YEAR = 2025


def analysis_base(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.analysis_base(Tables(spark, tables_dir).ledger_rows, year)


def monthly_summary(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.monthly_summary(R.analysis_base(Tables(spark, tables_dir).ledger_rows, year))


def monthly_trends(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.monthly_trends(monthly_summary(spark, tables_dir, year))


def category_breakdown(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.category_breakdown(R.analysis_base(Tables(spark, tables_dir).ledger_rows, year))


def category_month_pivot(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.category_month_pivot(R.analysis_base(Tables(spark, tables_dir).ledger_rows, year))


def budget_vs_actual(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, measure: str = "net") -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.budget_vs_actual(R.analysis_rows(t.ledger_rows, [year]), t.budgets, year, measure)


def budget_burn_rate(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, as_of: dt.date | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    as_of = as_of or dt.date(year, 6, 30)
    return R.budget_burn_rate(R.analysis_rows(t.ledger_rows, [year]), t.budgets, year, as_of)


def category_year_over_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    rows = R.analysis_rows(Tables(spark, tables_dir).ledger_rows, [year - 1, year])
    return R.category_year_over_year(rows, year)


def shared_vs_personal_spend(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.shared_vs_personal_spend(R.analysis_rows(Tables(spark, tables_dir).ledger_rows, [year]))


def merchant_spend_topk(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    return R.merchant_spend_topk(R.analysis_rows(Tables(spark, tables_dir).ledger_rows, [year]), k)


def cross_account_category_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.cross_account_category_month(R.analysis_base(Tables(spark, tables_dir).ledger_rows, year))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.amount_quantiles_by_category(R.analysis_base(Tables(spark, tables_dir).ledger_rows, year))


def report_publish(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, run_ts: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the year's five reports per account and upsert changed monthly summaries into the
    published table; returns the published rows of the year after the run.

    The analysis base is written once and all five reports read it, so the ledger is scanned a
    single time. The new published table keeps other years as they were.
    """
    from tallyspark.plans.common import now_utc
    from tallyspark.sources.storage import write_version

    run_ts = run_ts or now_utc()
    t = Tables(spark, tables_dir)
    base = write_version(R.analysis_base(t.ledger_rows, year), "analysis_base", out_dir)
    summary = R.monthly_summary(base)
    reports = {
        "monthly_summary": summary,
        "category_breakdown": R.category_breakdown(base),
        "category_month_pivot": R.category_month_pivot(base),
        "budget_vs_actual": R.budget_vs_actual(base, t.budgets, year),
        "monthly_trends": R.monthly_trends(summary),
    }
    for name, report in reports.items():
        write_version(report.withColumn("report_year", F.lit(year)), name, out_dir, partition_by=["report_year"])
    fresh = R.upsert_published(t.published_months, summary, year, run_ts)
    others = t.published_months.where(~F.col("year_month").startswith(f"{year}-")).select(*R.PUBLISHED_COLUMNS)
    stored = write_version(others.unionByName(fresh), "published_months", out_dir)
    return stored.where(F.col("year_month").startswith(f"{year}-"))


def recurring_charges(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    """Subscriptions and the like, with what they cost and whether they still run."""
    return recurring(Tables(spark, tables_dir).ledger_rows, min_months)
