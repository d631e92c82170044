"""Ledger jobs: statistics, flags, notes, matching, refunds, patches, appends and exports.

Jobs that change the ledger write a new ledger version (partitioned by year) and return
their result read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import ledger as L
from tallyspark.operators import matching as M
from tallyspark.plans.common import DEFAULT_YEAR, now_utc
from tallyspark.sources.state import commit, in_years, year_of_row
from tallyspark.sources.storage import append_to, new_version_path, write_version
from tallyspark.sources.tables import Tables, spread_by


def _write_ledger(df: DataFrame, out_dir: str | None) -> DataFrame:
    return write_version(df.withColumn("year", F.year("date")), "ledger", out_dir, partition_by=["year"])


def ledger_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_stats(Tables(spark, tables_dir).ledger_rows)


def settlement_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.settlement_flags(Tables(spark, tables_dir).ledger_rows)


def decode_share_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_share_notes(Tables(spark, tables_dir).ledger_rows)


def encode_share_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.encode_share_notes(Tables(spark, tables_dir).ledger_rows)


def refund_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.refund_rate_by_merchant(Tables(spark, tables_dir).ledger_rows)


def learn_merchant_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.learn_merchant_lookup(Tables(spark, tables_dir).ledger_rows)


def near_duplicates(spark: SparkSession, tables_dir: str, tolerance_days: int = 3, amount_tolerance: float = 0.01) -> DataFrame:
    return M.near_duplicates(Tables(spark, tables_dir).ledger_rows, tolerance_days, amount_tolerance)


def duplicate_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return M.duplicate_clusters(Tables(spark, tables_dir).ledger_rows, out_dir)


def match_refunds(spark: SparkSession, tables_dir: str, allow_partial: bool = True) -> DataFrame:
    return M.match_refunds(Tables(spark, tables_dir).ledger_rows, allow_partial)


def refund_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile refunds and write the refund status columns into a new ledger version."""
    ledger = Tables(spark, tables_dir).ledger_rows
    recon = write_version(M.refund_reconciliation(ledger, M.match_refunds(ledger)), "refund_reconciliation", out_dir)
    _write_ledger(L.with_reconciliation(ledger, recon), out_dir)
    return recon


def refund_postings(
    spark: SparkSession, tables_dir: str, year: int | None = None, out_dir: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Postings for live refunds not yet in the feed; posted rows get refund_created_at."""
    t = Tables(spark, tables_dir)
    pending = L.pending_refunds(t.ledger_rows, year)
    posts = write_version(L.refund_postings_for(pending, t.account_users), "refund_outbox", out_dir)
    ts = F.lit(run_ts or now_utc()).cast("timestamp")
    posted = pending.select("id").withColumn("_posted", F.lit(True))
    lg = t.ledger_rows.join(posted, "id", "left")
    lg = lg.withColumn("refund_created_at", F.when(F.col("_posted"), ts).otherwise(F.col("refund_created_at"))).drop("_posted")
    _write_ledger(lg, out_dir)
    return posts


def export_projection(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.export_projection(t.ledger_rows, t.account_users, year)


def _marked(t: Tables, published: DataFrame, year: int, out_dir: str | None, marks: DataFrame | None = None) -> None:
    """Mark exported rows written, in the state folder if there is one, together with the export marks."""
    # An export holds rows of its year alone.
    rows = L.mark_written(in_years(t.ledger_rows, [year]), published, year)
    state_dir = t.state_dir or new_version_path(t.spark, "ledger_state", out_dir)
    commit(t.spark, state_dir, added={"export_marks": marks} if marks is not None else None, years={"ledger_rows": (rows, [year])})


def export_unwritten(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Publish the year's unwritten rows, then mark the feed-linked ones written."""
    t = Tables(spark, tables_dir, state_dir)
    unwritten = t.ledger_rows.where(~F.coalesce(F.col("written"), F.lit(False))).select(F.col("id").alias("ledger_id"))
    rows = L.export_projection(t.ledger_rows, t.account_users, year).join(unwritten, "ledger_id", "left_semi")
    published = write_version(rows.withColumn("year", F.lit(year)), "export", out_dir, partition_by=["year"])
    _marked(t, published, year, out_dir)
    return published.select(
        "ledger_id", "account_id", "date", "amount", "description", "fingerprint", F.col("feed_id").isNotNull().alias("marked")
    )


def yearly_export(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    mode: str = "append",
    out_dir: str | None = None,
    run_ts: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish a year's export fully ('overwrite') or only what was not exported before ('append')."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    t = Tables(spark, tables_dir, state_dir)
    proj = L.export_projection(t.ledger_rows, t.account_users, year)
    rows = L.export_delta(proj, t.export_marks) if mode == "append" else proj
    published = write_version(rows.withColumn("year", F.lit(year)), "export", out_dir, partition_by=["year"])
    marks = L.export_marks_for(published, run_ts or now_utc())
    append_to(marks, "export_marks", out_dir)
    _marked(t, published, year, out_dir, marks)
    return published.select(*proj.columns)


def write_per_account(rows: DataFrame, year: int, out_dir: str | None = None) -> str:
    """Write exported rows for their readers, in a folder for each account of the year; returns the path.

    These are many small files, so all tasks share in writing them and put them in place themselves, and the
    job itself reads none of them back.
    """
    path = new_version_path(rows.sparkSession, "export", out_dir)
    by_account = spread_by(rows.withColumn("year", F.lit(year)), "account_id").write.partitionBy("year", "account_id")
    by_account.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    return path


def monthly_export_rounds(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    last_round: str | None = None,
    out_dir: str | None = None,
    state_dir: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Publish a year's ledger in one round per month of import, up to ``last_round`` (yyyy-MM).

    A round exports the rows that its account's export state does not know by feed id or fingerprint,
    and the next round reads the state it left. The state only grows, so a row that its own month's
    round turned down stays out, and each round needs its month's rows alone. Without ``state_dir``
    the state starts anew; with it, a later call goes on from there. Returns the rows exported by this call.
    """
    state_dir = state_dir or new_version_path(spark, "export_rounds", out_dir)
    stamp = run_ts or now_utc()
    t = Tables(spark, tables_dir, state_dir)
    month = t.ledger_rows.select(F.col("id").alias("ledger_id"), F.date_format("imported_at", "yyyy-MM").alias("round"))
    rows = L.export_projection(t.ledger_rows, t.account_users, year).join(month, "ledger_id")
    rows = write_version(rows, "export_candidates", out_dir, partition_by=["round"])
    months = sorted(r["round"] for r in rows.select("round").distinct().collect())
    exported = rows.limit(0)
    for number in [m for m in months if last_round is None or m <= last_round]:
        marks = Tables(spark, tables_dir, state_dir).export_marks
        new = write_version(L.export_delta(rows.where(F.col("round") == number), marks), "export_round", out_dir)
        write_per_account(new, year, out_dir)
        commit(spark, state_dir, added={"export_marks": L.export_marks_for(new, stamp)})
        exported = exported.unionByName(new)
    commit(spark, state_dir, years={"ledger_rows": (L.mark_written(in_years(t.ledger_rows, [year]), exported, year), [year])})
    return exported.select("account_id", "ledger_id", "round", "feed_id", "date", "amount", "description", "fingerprint")


def ledger_select(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    keys: DataFrame | None = None,
    include_deleted: bool = False,
) -> DataFrame:
    """Ledger rows by source, dates and keys; without any of them, the rows exported before."""
    t = Tables(spark, tables_dir)
    if keys is None and source is None and start_date is None and end_date is None:
        keys = t.export_marks.where("kind = 'id'").select("account_id", F.lit("feed_id").alias("kind"), "value")
    rows = L.ledger_select(t.ledger_rows, source, start_date, end_date, keys, include_deleted)
    return rows.select("id", "account_id", "date", "merchant", "amount", "source", "feed_id", "cc_reference_id", "deleted_at")


PATCH_OUTPUT = ["id", "amount", "description", "date", "category", "subcategory", "feed_id", "is_shared", "deleted_at", "updated_at"]


def patch_ledger(
    spark: SparkSession,
    tables_dir: str,
    patches: DataFrame,
    run_ts: dt.datetime | None = None,
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply a sparse patch table (id, patch_seq, amount, description, date, category,
    subcategory, feed_id, deleted) to the stored ledger and return the whole patched ledger.

    Only the years that patches touch are written, to ``state_dir`` or a new state folder."""
    state_dir = state_dir or new_version_path(spark, "ledger_state", out_dir)
    ledger = Tables(spark, tables_dir, state_dir).ledger_rows
    dates = ledger.join(patches.select("id"), "id", "left_semi").select("date").union(patches.where("date IS NOT NULL").select("date"))
    years = [r["year"] for r in dates.select(year_of_row().alias("year")).distinct().collect()]
    commit(spark, state_dir, years={"ledger_rows": (L.ledger_patch(in_years(ledger, years), patches, run_ts or now_utc()), years)})
    return Tables(spark, tables_dir, state_dir).ledger_rows.select(*PATCH_OUTPUT)


def append_ledger_rows(
    spark: SparkSession, tables_dir: str, batch: DataFrame, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Append candidate rows to the stored ledger; rows lacking required fields or repeating a
    feed id are written to the rejects with their reason. Returns one outcome per candidate.

    Only the new rows are written, to ``state_dir`` or a new state folder."""
    state_dir = state_dir or new_version_path(spark, "ledger_state", out_dir)
    ledger = Tables(spark, tables_dir, state_dir).ledger_rows
    decided = write_version(L.ledger_append(ledger, batch), "ledger_append_outcomes", out_dir)
    appended = L.with_append_defaults(decided.where(F.col("outcome") == "appended")).select(*ledger.columns)
    commit(spark, state_dir, added={"ledger_rows": appended})
    write_version(decided.where(F.col("outcome") != "appended"), "ledger_append_rejects", out_dir)
    return decided.select("id", "outcome", "reason")


def ledger_schema_evolve(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the refund-tracking columns the stored ledger lacks and write the evolved version."""
    return evolve_ledger(Tables(spark, tables_dir).ledger_rows, out_dir)


def evolve_ledger(ledger: DataFrame, out_dir: str | None = None) -> DataFrame:
    evolved = _write_ledger(L.ledger_schema_evolve(ledger), out_dir)
    return evolved.select("id", *[name for name, _, _ in L.REFUND_COLUMNS])
