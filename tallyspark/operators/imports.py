"""Statement import: dedupe kept lines against ledger and feed, and build what an import writes
(import results, ledger rows, expense postings, audit rows).

Identity of an imported line is (account, reference, credit flag): identical purchases with
different references are all imported, and a credit that reuses its charge's reference is
still imported. "First line per key" is found with a min-aggregation that combines partially
before the shuffle, so a reference repeated by a third of all lines never lands in one
window task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import MONEY, clean_merchant, norm_ref
from tallyspark.operators.categorize import categorize
from tallyspark.operators.feed import current_expenses, feed_is_refund
from tallyspark.operators.statements import conform, flag_credits, noise_reason
from tallyspark.operators.sync import new_row_id

ORDER_KEY = ["file_ts", "source_file", "row_no"]


def first_per_key(df: DataFrame, key: list[str], order: list[str] = ORDER_KEY) -> DataFrame:
    """Adds ``is_first``: the row is the first of its key by ``order`` (skew-safe)."""
    o = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*key).agg(F.min(o).alias("_first"))
    firsts = firsts.select(*[F.col(k).alias("_k_" + k) for k in key], "_first")
    cond = [df[k].eqNullSafe(firsts["_k_" + k]) for k in key]
    j = df.join(firsts, cond, "left")
    return j.withColumn("is_first", F.col("_first") == o).drop("_first", *["_k_" + k for k in key])


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """(account, reference, credit flag) of every ledger row, deleted ones included; repeated ones too."""
    return ledger.where(F.col("cc_reference_id").isNotNull()).select(
        "account_id", norm_ref(F.col("cc_reference_id")).alias("ref"), F.coalesce(F.col("is_refund"), F.lit(False)).alias("is_credit")
    )


def feed_keys(feed: DataFrame) -> DataFrame:
    """The same of every current expense."""
    cur = current_expenses(feed.drop("category", "users"))
    return cur.select(
        "account_id", norm_ref(F.col("details")).alias("ref"), feed_is_refund(F.col("cost"), F.col("description")).alias("is_credit")
    )


def dedup_status(lines: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """``status`` for kept lines with a reference: db_exists, remote_exists or added."""
    k = lines.withColumn("ref", F.col("import_ref"))
    key = ["account_id", "ref", "is_credit"]
    k = k.join(ledger_keys(ledger).distinct().withColumn("_in_db", F.lit(True)), key, "left")
    k = k.join(feed_keys(feed).distinct().withColumn("_in_feed", F.lit(True)), key, "left")
    k = first_per_key(k, key)
    status = (
        F.when(F.col("_in_db"), "db_exists")
        .when(F.col("_in_feed"), "remote_exists")
        .when(F.col("is_first"), "added")
        .otherwise("db_exists")
    )
    return k.withColumn("status", status).drop("_in_db", "_in_feed", "is_first", "ref")


IMPORT_COLUMNS = [
    "account_id", "source_file", "row_no", "date", "description_raw", "description", "amount", "is_credit",
    "is_refund", "cc_reference_id", "category_id", "category_name", "subcategory_id", "subcategory_name",
    "confidence", "status", "error",
]


def parse_lines(lines: DataFrame, default_year: int, any_bank: bool = False, distinct: bool = False) -> DataFrame:
    """Every conformed line with its drop reason, credit flags and clean merchant.

    An import goes by ``import_ref`` alone, so the detail text and the stricter reference are left out."""
    c = conform(lines, default_year, any_bank, distinct).drop("detail", "cc_reference_id")
    c = c.withColumn("drop_reason", F.when(F.col("reason").isNull(), noise_reason(c)))
    return flag_credits(c).withColumn("merchant", clean_merchant(F.col("description")))


def parsed_lines(lines: DataFrame, default_year: int, any_bank: bool = False) -> DataFrame:
    """``parse_lines``, written once.

    The text parsing is the costly part of an import and several branches read its result
    (categorisation, dedupe, errors); writing it cuts the lineage, so it runs once and a lost
    executor does not repeat it.
    """
    from tallyspark.sources.storage import write_version

    return write_version(parse_lines(lines, default_year, any_bank), "statement_parsed")


def kept_from_parsed(parsed: DataFrame) -> DataFrame:
    """Accepted lines that the noise filter keeps."""
    return parsed.where(F.col("reason").isNull() & F.col("drop_reason").isNull())


def import_results(
    lines: DataFrame,
    ledger: DataFrame,
    feed: DataFrame,
    lookup: DataFrame,
    issuer: DataFrame,
    rules: DataFrame,
    tree: DataFrame,
    default_year: int,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """One import result per distinct line not dropped as noise."""
    parsed = parsed if parsed is not None else parsed_lines(lines, default_year)
    return results_of(parsed, lambda kept: dedup_status(kept, ledger, feed), lookup, issuer, rules, tree)


def results_of(
    parsed: DataFrame, with_status: Callable[[DataFrame], DataFrame], lookup: DataFrame, issuer: DataFrame, rules: DataFrame, tree: DataFrame
) -> DataFrame:
    """Import results of parsed lines; ``with_status`` adds the ``status`` of those with a reference.

    Extra columns kept for the writers: ``bank``, ``file_ts``, ``matched_in``.
    """
    f = parsed.where(F.col("drop_reason").isNull())
    ok = f.where(F.col("reason").isNull() & F.col("import_ref").isNotNull())
    bad = f.where(F.col("reason").isNotNull() | F.col("import_ref").isNull()).withColumn(
        "error", F.coalesce(F.col("reason"), F.lit("missing_reference"))
    )
    cat = categorize(ok, lookup, issuer, rules, tree)
    st = with_status(cat).withColumn("error", F.lit(None).cast("string"))
    null_cat = {
        "category_id": F.lit(None).cast("int"),
        "category_name": F.lit(None).cast("string"),
        "subcategory_id": F.lit(None).cast("int"),
        "subcategory_name": F.lit(None).cast("string"),
        "confidence": F.lit(None).cast("string"),
        "matched_in": F.lit(None).cast("string"),
        "status": F.lit("error"),
    }
    bad = bad.withColumns(null_cat)

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "account_id", "source_file", "row_no", "date",
            F.col("description").alias("description_raw"),
            F.col("merchant").alias("description"),
            F.col("amount").cast(MONEY).alias("amount"),
            "is_credit", "is_refund",
            F.col("import_ref").alias("cc_reference_id"),
            "category_id", "category_name", "subcategory_id", "subcategory_name", "confidence", "status", "error",
            "bank", "file_ts", "matched_in",
        )

    return shape(st).unionByName(shape(bad))


def statement_to_ledger(results: DataFrame) -> DataFrame:
    """Ledger rows appended for added lines; ids derive from the line's identity key."""
    a = results.where(F.col("status") == "added")
    credit = F.col("is_credit")
    return a.select(
        "source_file",
        "row_no",
        new_row_id("stmt", F.col("account_id"), F.col("cc_reference_id"), F.col("is_credit")).alias("id"),
        "account_id",
        "date",
        F.col("description_raw").alias("merchant"),
        F.col("description").alias("description"),
        F.when(~credit, F.col("description_raw")).alias("raw_description"),
        F.when(credit, -F.abs(F.col("amount"))).otherwise(F.abs(F.col("amount"))).cast(MONEY).alias("amount"),
        F.when(~credit, F.abs(F.col("amount"))).cast(MONEY).alias("raw_amount"),
        F.col("bank").alias("source"),
        F.element_at(F.split("source_file", "/"), -1).alias("ledger_source_file"),
        F.when(~credit, F.col("category_name")).alias("category"),
        F.when(~credit, F.col("subcategory_name")).alias("subcategory"),
        "category_id",
        "subcategory_id",
        credit.alias("is_refund"),
        (~credit).alias("is_shared"),
        F.lit(None).cast("bigint").alias("feed_id"),
        "cc_reference_id",
        F.when(~credit, F.col("date")).alias("statement_date"),
        F.concat(F.lit("cc_reference_id: "), F.col("cc_reference_id")).alias("notes"),
    )


def appended_ledger_rows(results: DataFrame, ledger: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Import results with status added, as rows in the ledger's own layout."""
    rows = statement_to_ledger(results).drop("source_file", "row_no").withColumnRenamed("ledger_source_file", "source_file")
    ts = F.lit(run_ts).cast("timestamp")
    defaults = {
        "written": F.lit(False),
        "currency": F.lit("USD"),
        "imported_at": ts,
        "updated_at": ts,
        "split_type": F.lit("self"),
    }
    cols = []
    for f in ledger.schema.fields:
        if f.name in rows.columns:
            e = F.col(f.name)
        elif f.name in defaults:
            e = defaults[f.name]
        else:
            e = F.lit(None)
        cols.append(e.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def expense_postings(results: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two legs per added charge: the self user pays the amount, I owe it.

    Postings with neither category id go out with ``rejected`` true.
    """
    a = results.where((F.col("status") == "added") & ~F.col("is_credit")).join(
        accounts.select("account_id", "my_user_id", "self_user_id"), "account_id", "left"
    )
    zero = F.lit(0).cast(MONEY)
    amt = F.abs(F.col("amount")).cast(MONEY)
    legs = F.array(
        F.struct(F.lit("self").alias("leg"), F.col("self_user_id").alias("user_id"), amt.alias("paid"), zero.alias("owed")),
        F.struct(F.lit("me").alias("leg"), F.col("my_user_id").alias("user_id"), zero.alias("paid"), amt.alias("owed")),
    )
    posted_at = F.make_timestamp(F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(12), F.lit(0), F.lit(0), F.lit("UTC"))
    return a.select(
        "source_file",
        "row_no",
        F.inline(legs),
        posted_at.alias("posted_at"),
        F.col("cc_reference_id").alias("details"),
        F.coalesce("subcategory_id", "category_id").alias("category_post_id"),
    ).withColumn("rejected", F.col("category_post_id").isNull())


def import_audit(
    lines: DataFrame, results: DataFrame, default_year: int, source_type: str | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """One audit row per statement file: attempted = imported + skipped + failed."""
    c = parsed if parsed is not None else parsed_lines(lines, default_year)
    noise = c.where(F.col("drop_reason").isNotNull()).select("source_file", "row_no", F.lit("noise").alias("status"))
    outcome = results.select("source_file", "row_no", "status").unionByName(noise)
    per_file = c.groupBy("account_id", "source_file").agg(
        F.first("bank").alias("source_type"), F.max("file_ts").alias("run_ts"), F.count(F.lit(1)).alias("records_attempted")
    )
    o = outcome.join(c.select("source_file", "row_no", "account_id"), ["source_file", "row_no"]).groupBy(
        "account_id", "source_file"
    ).agg(
        F.count(F.when(F.col("status") == "added", 1)).alias("records_imported"),
        F.count(F.when(F.col("status").isin("noise", "db_exists", "remote_exists"), 1)).alias("records_skipped"),
        F.count(F.when(F.col("status") == "error", 1)).alias("records_failed"),
    )
    out = per_file.join(o, ["account_id", "source_file"], "left").select(
        "account_id",
        "source_file",
        "source_type",
        "records_attempted",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in ("records_imported", "records_skipped", "records_failed")],
        "run_ts",
    )
    if source_type:
        out = out.where(F.col("source_type") == source_type.lower())
    return out
