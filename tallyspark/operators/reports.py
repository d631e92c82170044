"""Spending reports over the analysis base of the ledger.

All reports start from :func:`analysis_rows`: one year of live, feed-linked, non-payment
ledger rows with refund-signed shares. Aggregations are hash aggregations keyed by account
(partial aggregation happens before the shuffle), and every window runs on already-aggregated
rows partitioned by account, never on the raw fact table or without a partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions import (
    MONEY,
    analysis_drop,
    decode_owed,
    decode_paid,
    div_round_half_up,
    pct_round,
    refund_text,
    round_cents,
    strip_ws,
)
from tallyspark.functions.money import units

MONTH_COLS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
TOTAL = "TOTAL"
PCT = DecimalType(9, 2)


def _year_bounds(years: Iterable[int]) -> Column:
    conds = None
    for y in years:
        c = F.col("date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
        conds = c if conds is None else conds | c
    return conds


def signed_shares(paid: Column, owed: Column, is_refund: Column) -> tuple[Column, Column]:
    """Refund sign rule: refunds turn both shares negative, and a refund that was only
    paid (paid above 0, owed 0) becomes owed back: owed = -paid, paid = 0."""
    paid_only = is_refund & (paid > 0) & (owed == 0)
    p = F.when(paid_only, F.lit(0).cast(MONEY)).when(is_refund, -F.abs(paid)).otherwise(paid)
    o = F.when(paid_only, -paid).when(is_refund, -F.abs(owed)).otherwise(owed)
    return p.cast(MONEY), o.cast(MONEY)


def analysis_rows(ledger: DataFrame, years: Iterable[int]) -> DataFrame:
    """Report base with helper columns (merchant, split_type) kept for the reports that need them."""
    years = list(years)
    live = ledger.where(_year_bounds(years) & F.col("feed_id").isNotNull() & F.col("deleted_at").isNull())
    live = live.where(~analysis_drop(F.col("description"), F.col("category"), F.col("subcategory")))
    paid = F.coalesce(F.col("my_paid"), decode_paid(F.col("notes")))
    owed = F.coalesce(F.col("my_owed"), decode_owed(F.col("notes")))
    is_refund = F.coalesce(F.col("is_refund"), F.lit(False)) | refund_text(F.col("description"))
    p, o = signed_shares(paid, owed, is_refund)
    return live.select(
        "id",
        "account_id",
        "date",
        F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"),
        "subcategory",
        p.alias("paid"),
        o.alias("owed"),
        (p - o).cast(MONEY).alias("net"),
        is_refund.alias("is_refund"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.year("date").alias("year"),
        "merchant",
        "split_type",
    )


ANALYSIS_COLUMNS = [
    "id", "account_id", "date", "category", "subcategory", "paid", "owed", "net",
    "is_refund", "year_month", "month_name",
]


def analysis_base(ledger: DataFrame, year: int) -> DataFrame:
    """One year of live, feed-linked, non-payment ledger rows with signed shares."""
    return analysis_rows(ledger, [year]).select(*ANALYSIS_COLUMNS)


def monthly_summary(base: DataFrame) -> DataFrame:
    """Per account and month: owed total, mean and count, paid and net totals, running total,
    and percent change from the previous month that has rows."""
    m = base.groupBy("account_id", "year_month").agg(
        F.sum("owed").alias("s_owed"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("paid").alias("s_paid"),
        F.sum("net").alias("s_net"),
    )
    w = Window.partitionBy("account_id").orderBy("year_month")
    prev = F.lag("s_owed").over(w)
    change = (
        F.when(prev.isNull(), F.lit(0.0))
        .when((prev == 0) & (F.col("s_owed") == 0), F.lit(0.0))
        .when(prev == 0, F.lit(None))
        .otherwise(pct_round(F.col("s_owed") - prev, prev, zero_when_no_whole=False).cast("double"))
    )
    return m.select(
        "account_id",
        "year_month",
        F.col("s_owed").cast(MONEY).alias("total_spent_net"),
        round_cents(F.col("s_owed"), F.col("transaction_count")).alias("avg_transaction"),
        "transaction_count",
        F.col("s_paid").cast(MONEY).alias("total_paid"),
        F.col("s_net").cast(MONEY).alias("total_net"),
        F.sum("s_owed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("cumulative_spending"),
        change.cast("double").alias("mom_change"),
    )


def monthly_trends(summary: DataFrame) -> DataFrame:
    """Three-month moving mean and year-to-date mean over months that have rows."""
    w = Window.partitionBy("account_id").orderBy("year_month")
    w3 = w.rowsBetween(-2, 0)
    wy = w.rowsBetween(Window.unboundedPreceding, 0)
    t = F.col("total_spent_net")
    return summary.select(
        "account_id",
        "year_month",
        t.alias("total_spent"),
        round_cents(F.sum(t).over(w3), F.count(t).over(w3)).alias("three_month_avg"),
        round_cents(F.sum(t).over(wy), F.count(t).over(wy)).alias("ytd_avg"),
    )


def category_breakdown(base: DataFrame) -> DataFrame:
    """Per account and category: owed total, mean, count, share of the account total; TOTAL last."""
    cat = base.groupBy("account_id", "category").agg(F.sum("owed").alias("s"), F.count(F.lit(1)).alias("count"))
    tot = base.groupBy("account_id").agg(F.sum("owed").alias("acct_s"), F.count(F.lit(1)).alias("acct_n"))
    j = cat.join(tot, "account_id")
    w = Window.partitionBy("account_id").orderBy(F.col("s").desc(), F.col("category").asc())
    rows = j.select(
        "account_id",
        "category",
        F.col("s").cast(MONEY).alias("total"),
        round_cents(F.col("s"), F.col("count")).alias("average"),
        "count",
        pct_round(F.col("s"), F.col("acct_s")).try_cast(PCT).alias("percent"),
        F.row_number().over(w).alias("position"),
    )
    ncat = cat.groupBy("account_id").agg(F.count(F.lit(1)).alias("ncat"))
    totals = tot.join(ncat, "account_id").select(
        "account_id",
        F.lit(TOTAL).alias("category"),
        F.col("acct_s").cast(MONEY).alias("total"),
        round_cents(F.col("acct_s"), F.col("acct_n")).alias("average"),
        F.col("acct_n").alias("count"),
        F.lit(100).cast(PCT).alias("percent"),
        (F.col("ncat") + 1).cast("int").alias("position"),
    )
    return rows.unionByName(totals)


def category_month_pivot(base: DataFrame) -> DataFrame:
    """Net spend per account, category and calendar month as twelve columns, with totals."""
    zero = F.lit(0).cast(MONEY)
    p = (
        base.withColumn("m", F.month("date"))
        .groupBy("account_id", "category")
        .pivot("m", list(range(1, 13)))
        .agg(F.sum("net"))
    )
    months = [F.coalesce(F.col(str(i + 1)), zero).cast(MONEY).alias(MONTH_COLS[i]) for i in range(12)]
    p = p.select("account_id", "category", *months)
    p = p.withColumn("total", sum((F.col(c) for c in MONTH_COLS), zero).cast(MONEY))
    w = Window.partitionBy("account_id").orderBy(F.col("total").desc(), F.col("category").asc())
    rows = p.withColumn("position", F.row_number().over(w))
    totals = p.groupBy("account_id").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in MONTH_COLS],
        F.sum("total").cast(MONEY).alias("total"),
        (F.count(F.lit(1)) + 1).cast("int").alias("position"),
    ).withColumn("category", F.lit(TOTAL))
    return rows.unionByName(totals).select("account_id", "category", *MONTH_COLS, "total", "position")


def _budget_side(budgets: DataFrame, year: int) -> DataFrame:
    b = budgets.where(F.col("year") == year).dropDuplicates(["account_id", "category", "year"])
    return b.groupBy("account_id", strip_ws(F.col("category")).alias("category")).agg(
        F.sum("budget").cast(MONEY).alias("budget")
    )


def _actual_side(base: DataFrame, measure: str) -> DataFrame:
    key = F.concat(F.col("category"), F.lit(" - "), F.coalesce(F.col("subcategory"), F.lit("Other")))
    return base.groupBy("account_id", key.alias("category")).agg(F.sum(measure).cast(MONEY).alias("actual"))


def budget_vs_actual(base: DataFrame, budgets: DataFrame, year: int, measure: str = "net") -> DataFrame:
    """Actual spend (net, or owed) against the budget per account and 'Parent - Leaf' key."""
    if measure not in ("net", "owed"):
        raise ValueError("measure must be 'net' or 'owed'")
    zero = F.lit(0).cast(MONEY)
    j = _actual_side(base, measure).join(_budget_side(budgets, year), ["account_id", "category"], "full_outer")
    j = j.select(
        "account_id",
        "category",
        F.coalesce("actual", zero).alias("actual"),
        F.coalesce("budget", zero).alias("budget"),
    ).withColumn("variance", (F.col("actual") - F.col("budget")).cast(MONEY))

    def finish(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "percent_used",
            F.when(F.col("budget") > 0, pct_round(F.col("actual"), F.col("budget"))).otherwise(0).try_cast(DecimalType(12, 2)),
        ).withColumn("status", F.when(F.col("variance") <= 0, "Under Budget").otherwise("Over Budget"))

    w = Window.partitionBy("account_id").orderBy(F.col("variance").desc(), F.col("category").asc())
    rows = finish(j).withColumn("position", F.row_number().over(w))
    totals = finish(
        j.groupBy("account_id").agg(
            F.sum("actual").cast(MONEY).alias("actual"),
            F.sum("budget").cast(MONEY).alias("budget"),
            F.sum("variance").cast(MONEY).alias("variance"),
            (F.count(F.lit(1)) + 1).cast("int").alias("position"),
        )
    ).withColumn("category", F.lit(TOTAL))
    cols = ["account_id", "category", "actual", "budget", "variance", "percent_used", "status", "position"]
    return rows.select(*cols).unionByName(totals.select(*cols))


def budget_burn_rate(base: DataFrame, budgets: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """Spend up to ``as_of`` against the budget prorated by day of year, per budget row."""
    zero = F.lit(0).cast(MONEY)
    doy = as_of.timetuple().tm_yday
    days = 366 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 365
    actual = _actual_side(base.where(F.col("date") <= F.lit(as_of)), "net")
    j = _budget_side(budgets, year).join(actual, ["account_id", "category"], "left")
    prorated = (div_round_half_up(units(F.col("budget")) * doy, F.lit(days)) / 100).cast(MONEY)
    return j.select(
        "account_id",
        "category",
        F.coalesce("actual", zero).alias("actual"),
        "budget",
        prorated.alias("prorated"),
    ).withColumn("burn", (F.col("actual") - F.col("prorated")).cast(MONEY)).withColumn(
        "on_track", F.col("burn") <= 0
    )


def category_year_over_year(rows: DataFrame, year: int) -> DataFrame:
    """Owed spend and share per account and category, this year against the previous one.

    ``rows`` is :func:`analysis_rows` over both years.
    """
    zero = F.lit(0).cast(MONEY)
    c = rows.groupBy("account_id", "category").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("owed"))), zero).cast(MONEY).alias("this_total"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("owed"))), zero).cast(MONEY).alias("last_total"),
    )
    w = Window.partitionBy("account_id")
    return c.select(
        "account_id",
        "category",
        "this_total",
        "last_total",
        pct_round(F.col("this_total"), F.sum("this_total").over(w)).try_cast(PCT).alias("this_share"),
        pct_round(F.col("last_total"), F.sum("last_total").over(w)).try_cast(PCT).alias("last_share"),
        (F.col("this_total") - F.col("last_total")).cast(MONEY).alias("change"),
    )


def shared_vs_personal_spend(rows: DataFrame) -> DataFrame:
    """Owed spend per account split into my own, partner-shared and group-split expenses."""
    zero = F.lit(0).cast(MONEY)
    st = F.coalesce(F.col("split_type"), F.lit("self"))

    def part(kind):
        return F.coalesce(F.sum(F.when(st == kind, F.col("owed"))), zero).cast(MONEY)

    a = rows.groupBy("account_id").agg(part("self").alias("personal"), part("partner").alias("partner"), part("split").alias("split"))
    a = a.withColumn("total", (F.col("personal") + F.col("partner") + F.col("split")).cast(MONEY))
    return a.withColumn("shared_percent", pct_round(F.col("partner") + F.col("split"), F.col("total")).try_cast(PCT))


def merchant_spend_topk(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by owed spend per account (a top-k report: the limit is the feature)."""
    m = rows.groupBy("account_id", "merchant").agg(F.sum("owed").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("account_id").orderBy(F.col("total").desc(), F.col("merchant").asc())
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def cross_account_category_month(base: DataFrame) -> DataFrame:
    """Owed spend per category and month over all accounts, with the number of accounts spending."""
    return base.groupBy("category", "year_month").agg(
        F.sum("owed").cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("account_id").alias("accounts"),
    )


def amount_quantiles_by_category(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive owed amounts per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so no group is sorted
    in one task; with ``accuracy`` 10000 the rank error is at most 0.01% of the group size.
    """
    q = F.percentile_approx("owed", [0.5, 0.9, 0.99], accuracy)
    a = base.where(F.col("owed") > 0).groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return a.select(
        "category",
        "rows",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


SUMMARY_MEASURES = [
    "total_spent_net", "avg_transaction", "transaction_count", "total_paid", "total_net", "cumulative_spending", "mom_change",
]
PUBLISHED_COLUMNS = ["account_id", "year_month", *SUMMARY_MEASURES, "written", "calculated_at", "updated_at"]


def upsert_published(published: DataFrame, summary: DataFrame, year: int, run_ts: dt.datetime) -> DataFrame:
    """The published monthly table for ``year`` after upserting a fresh monthly summary.

    Repeated published rows of a month collapse to the most recently updated one, keeping the
    earliest ``calculated_at``. A month is rewritten when it is new, unwritten or any measure
    differs; other months keep their old values. Every returned row is marked written.
    """
    prefix = f"{year}-"
    p = published.where(F.col("year_month").startswith(prefix))
    cols = [c for c in PUBLISHED_COLUMNS if c not in ("account_id", "year_month", "calculated_at")]
    old = p.groupBy("account_id", "year_month").agg(
        F.max_by(F.struct(*cols), "updated_at").alias("o"),
        F.min("calculated_at").alias("o_calculated_at"),
    )
    n = summary.select("account_id", "year_month", F.struct(*SUMMARY_MEASURES).alias("n"))
    j = old.join(n, ["account_id", "year_month"], "full_outer")
    differs = F.lit(False)
    for m in SUMMARY_MEASURES:
        differs = differs | ~F.col("o." + m).eqNullSafe(F.col("n." + m))
    rewrite = F.col("n").isNotNull() & (F.col("o").isNull() | ~F.coalesce(F.col("o.written"), F.lit(False)) | differs)
    ts = F.lit(run_ts).cast("timestamp")
    pick = {m: F.when(rewrite, F.col("n." + m)).otherwise(F.col("o." + m)).alias(m) for m in SUMMARY_MEASURES}
    return j.select(
        "account_id",
        "year_month",
        *[pick[m] for m in SUMMARY_MEASURES],
        F.lit(True).alias("written"),
        F.coalesce(F.col("o_calculated_at"), ts).alias("calculated_at"),
        F.when(rewrite, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )
