"""Statement jobs: conform, filter, clean, categorise, dedupe and import landed statement lines.

``default_year`` (for dates written without a year) defaults to 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import categorize as C
from tallyspark.operators import imports as I
from tallyspark.operators import statements as S
from tallyspark.operators.feed import current_expenses
from tallyspark.plans.common import DEFAULT_YEAR, now_utc
from tallyspark.sources.state import commit
from tallyspark.sources.storage import append_to, write_version
from tallyspark.sources.tables import Tables


def statement_conform(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Typed statement table; rejected lines are also quarantined with their reason."""
    c = S.conform(Tables(spark, tables_dir).statement_lines, default_year).select(*S.CONFORM_COLUMNS, "file_ts")
    c = write_version(c, "statement_conformed", out_dir)
    write_version(c.where(F.col("reason").isNotNull()), "statement_rejects", out_dir)
    return c.select(*S.CONFORM_COLUMNS)


def statement_noise_filter(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    c = S.conform(Tables(spark, tables_dir).statement_lines, default_year)
    return S.with_noise(c).select("source_file", "row_no", "drop_reason")


def flag_statement_credits(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    k = S.kept_lines(Tables(spark, tables_dir).statement_lines, default_year)
    return k.select("source_file", "row_no", "amount", "is_credit", "is_refund")


def clean_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.clean_merchants(Tables(spark, tables_dir).statement_lines)


def import_ids(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return S.import_ids(S.conform(Tables(spark, tables_dir).statement_lines, default_year))


def statement_slice(
    spark: SparkSession,
    tables_dir: str,
    offset: int = 0,
    limit: int = 0,
    merchant_filter: str | None = None,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    default_year: int = DEFAULT_YEAR,
) -> DataFrame:
    c = S.with_noise(S.conform(Tables(spark, tables_dir).statement_lines, default_year)).where(F.col("drop_reason").isNull())
    return S.statement_slice(c, offset, limit, merchant_filter, start_date, end_date)


def late_line_report(spark: SparkSession, tables_dir: str, lateness_days: int = 45, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return S.late_line_report(S.conform(Tables(spark, tables_dir).statement_lines, default_year), lateness_days)


def statement_month_coverage(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return S.statement_month_coverage(S.conform(Tables(spark, tables_dir).statement_lines, default_year))


def reject_summary(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return S.reject_summary(S.conform(Tables(spark, tables_dir).statement_lines, default_year))


def distinct_merchants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_merchants_approx(Tables(spark, tables_dir).statement_lines)


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return S.heavy_hitter_merchants(S.conform(Tables(spark, tables_dir).statement_lines, default_year))


def resolve_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.resolve_category_paths(t.issuer_categories, t.merchant_lookup, t.category_tree)


def categorize(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    k = S.kept_lines(t.statement_lines, default_year)
    c = C.categorize(k, t.merchant_lookup, t.issuer_categories, t.category_rules, t.category_tree)
    return c.select("source_file", "row_no", *C.CAT_FIELDS, "confidence", "matched_in")


def categorize_by_keyword(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = S.with_noise(S.conform(t.statement_lines, default_year)).where(F.col("drop_reason").isNull())
    kw = C.keyword_table(t.merchant_lookup, t.issuer_categories, t.category_tree)
    return C.categorize_by_keyword(kept, kw)


def unknown_issuer_labels(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = S.with_noise(S.conform(t.statement_lines, default_year)).where(F.col("drop_reason").isNull())
    return C.unknown_issuer_labels(kept, t.issuer_categories)


def import_dedup_status(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    k = S.kept_lines(t.statement_lines, default_year).where(F.col("import_ref").isNotNull())
    st = I.dedup_status(k, t.ledger_rows, t.feed_expenses)
    return st.select("source_file", "row_no", "account_id", F.col("import_ref").alias("cc_reference_id"), "is_credit", "status")


def _results(t: Tables, default_year: int, parsed: DataFrame | None = None) -> DataFrame:
    return I.import_results(
        t.statement_lines, t.ledger_rows, t.feed_expenses, t.merchant_lookup, t.issuer_categories,
        t.category_rules, t.category_tree, default_year, parsed,
    )


def import_plan(t: Tables, default_year: int, out_dir: str | None, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Run one batch import and write all of its outputs; returns the written tables."""
    parsed = I.parsed_lines(t.statement_lines, default_year)
    return write_import(t, t.statement_lines, parsed, _results(t, default_year, parsed), default_year, out_dir, run_ts)


def write_import(
    t: Tables, lines: DataFrame, parsed: DataFrame, results: DataFrame, default_year: int, out_dir: str | None, run_ts: dt.datetime
) -> dict[str, DataFrame]:
    """Write import results and all that follows from them. With a state folder, added lines join the
    ledger there, last of all."""
    from tallyspark.operators.ledger import refund_postings_for

    res = write_version(results, "import_results", out_dir)
    write_version(res.where(F.col("status") == "error"), "statement_rejects", out_dir)
    rows = I.statement_to_ledger(res).withColumn("imported_at", F.lit(run_ts).cast("timestamp"))
    added = write_version(rows.withColumn("year", F.year("date")), "ledger_appends", out_dir, partition_by=["year"])
    posts = I.expense_postings(res, t.account_users)
    postings = write_version(posts.where(~F.col("rejected")), "postings_outbox", out_dir)
    write_version(posts.where(F.col("rejected")), "postings_rejects", out_dir)
    refunds = refund_postings_for(added.where(F.col("is_refund")), t.account_users)
    write_version(refunds, "refund_outbox", out_dir)
    audit = I.import_audit(lines, res, default_year, parsed=parsed)
    append_to(audit.withColumn("logged_at", F.lit(run_ts).cast("timestamp")), "import_log", out_dir)
    if t.state_dir:
        commit(t.spark, t.state_dir, added={"ledger_rows": I.appended_ledger_rows(res, t.ledger_rows, run_ts)})
    return {"results": res, "ledger_rows": added, "postings": postings, "audit": audit}


def statement_import(
    spark: SparkSession,
    tables_dir: str,
    default_year: int = DEFAULT_YEAR,
    out_dir: str | None = None,
    run_ts: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Import all landed lines and return one import result per line not dropped as noise."""
    out = import_plan(Tables(spark, tables_dir, state_dir), default_year, out_dir, run_ts or now_utc())
    return out["results"].select(*I.IMPORT_COLUMNS)


def statement_to_ledger(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Ledger rows an import appends, written to the ledger appends partitioned by year."""
    rows = I.statement_to_ledger(_results(Tables(spark, tables_dir), default_year))
    written = write_version(rows.withColumn("year", F.year("date")), "ledger_appends", out_dir, partition_by=["year"])
    return written.drop("year")


def expense_postings(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    results = write_version(_results(t, default_year), "import_results", out_dir)
    posts = I.expense_postings(results, t.account_users)
    write_version(posts.where(F.col("rejected")), "postings_rejects", out_dir)
    return write_version(posts.where(~F.col("rejected")).drop("rejected"), "postings", out_dir)


def import_audit(
    spark: SparkSession, tables_dir: str, source_type: str | None = None, default_year: int = DEFAULT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """Audit rows per statement file, appended to the import log; newest first."""
    t = Tables(spark, tables_dir)
    parsed = I.parsed_lines(t.statement_lines, default_year)
    audit = I.import_audit(t.statement_lines, _results(t, default_year, parsed), default_year, source_type, parsed)
    append_to(audit, "import_log", out_dir)
    return audit.orderBy(F.col("run_ts").desc(), F.col("source_file").asc())


def uncategorized_backlog(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    k = S.kept_lines(t.statement_lines, default_year)
    c = C.categorize(k, t.merchant_lookup, t.issuer_categories, t.category_rules, t.category_tree)
    d = c.where(F.col("matched_in") == "default")
    return d.groupBy("account_id", "merchant").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(18,2)").alias("total"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def match_expenses_fuzzy(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    from tallyspark.operators.matching import match_expenses_fuzzy as fuzzy

    t = Tables(spark, tables_dir)
    return fuzzy(I.kept_from_parsed(I.parsed_lines(t.statement_lines, default_year)), current_expenses(t.feed_expenses.drop("users")))


def unposted_charges(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    from tallyspark.operators.matching import unposted_charges as unposted

    t = Tables(spark, tables_dir)
    kept = I.kept_from_parsed(I.parsed_lines(t.statement_lines, default_year))
    return unposted(kept, t.ledger_rows, current_expenses(t.feed_expenses.drop("category", "users")), t.statement_lines)


def reference_reconciliation(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    from tallyspark.operators.matching import reference_reconciliation as reconcile

    t = Tables(spark, tables_dir)
    return reconcile(S.kept_lines(t.statement_lines, default_year), t.ledger_rows, current_expenses(t.feed_expenses.drop("users")))


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable feed description for every distinct raw statement description."""
    t = Tables(spark, tables_dir)
    return S.clean_descriptions(t.statement_lines, t.merchant_lookup)


def merchant_category_classifier(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Train on the ledger's categorised rows and predict a category for every kept statement
    line that the merchant lookup does not know."""
    from tallyspark.operators import classifier as K

    t = Tables(spark, tables_dir)
    model = K.train(t.ledger_rows)
    k = S.kept_lines(t.statement_lines, default_year)
    c = C.categorize(k, t.merchant_lookup, t.issuer_categories, t.category_rules, t.category_tree)
    misses = c.where(F.col("matched_in") != "lookup").select("account_id", "source_file", "row_no", "merchant")
    return K.predict(model, misses).select(
        "account_id", "source_file", "row_no", "merchant", "category", "subcategory", "probability"
    )


def categorization_quality(spark: SparkSession, tables_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Accuracy of each categorisation tier, judged by the feed."""
    from tallyspark.operators.matching import match_expenses_fuzzy as fuzzy

    t = Tables(spark, tables_dir)
    kept, current = I.kept_from_parsed(I.parsed_lines(t.statement_lines, default_year)), current_expenses(t.feed_expenses.drop("users"))
    categorized = C.categorize(kept, t.merchant_lookup, t.issuer_categories, t.category_rules, t.category_tree)
    return C.categorization_quality(categorized, fuzzy(kept, current), current)
