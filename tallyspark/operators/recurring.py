"""Recurring charges: merchants that charge an account month after month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import MONEY, strip_ws
from tallyspark.functions.flags import broad_drop


def ledger_merchant() -> Column:
    """What a ledger row was bought from, for comparing: its description or, if blank, its merchant."""
    own = strip_ws(F.col("description"))
    return F.lower(F.when(F.coalesce(own, F.lit("")) == "", strip_ws(F.col("merchant"))).otherwise(own))


def recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """One row per unbroken run of at least ``min_months`` months in which a merchant charged an account.

    Charges are summed per month before any window, so a window holds at most one row per month.
    """
    rows = ledger.where(F.col("deleted_at").isNull() & ~F.col("is_refund") & ~broad_drop(F.col("description")))
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    amount = F.abs(F.coalesce("raw_amount", "amount"))
    monthly = rows.groupBy("account_id", ledger_merchant().alias("merchant"), month).agg(F.sum(amount).alias("spent"), F.count(F.lit(1)).alias("charges"))
    latest = monthly.groupBy("account_id").agg(F.max("month").alias("latest"))
    # Within an unbroken run, months and their numbers grow alike.
    place = F.row_number().over(Window.partitionBy("account_id", "merchant").orderBy("month"))
    runs = monthly.withColumn("run", F.col("month") - place).groupBy("account_id", "merchant", "run").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("charges").alias("charges"),
        F.sum("spent").cast(MONEY).alias("total"),
        F.min("spent").cast(MONEY).alias("lowest"),
        F.max("spent").cast(MONEY).alias("highest"),
        F.max_by("spent", "month").cast(MONEY).alias("last_amount"),
    )
    name = lambda m: F.format_string("%04d-%02d", F.floor(F.col(m) / 12), F.col(m) % 12 + 1).alias(f"{m}_month")
    return runs.where(F.col("months") >= min_months).join(latest, "account_id").select(
        "account_id", "merchant", name("first"), name("last"), "months", "charges", "total", "lowest", "highest", "last_amount",
        (F.col("last") >= F.col("latest") - 1).alias("active"),
    )
