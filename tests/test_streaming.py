"""Streaming jobs: the result after every file is consumed equals the batch job, whatever the
split of the input into arrivals, and a restart consumes only the new files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tallyspark.operators.imports import IMPORT_COLUMNS
from tallyspark.plans.statements import statement_import
from tallyspark.sources.tables import Tables
from tallyspark.streaming import feed as FS
from tallyspark.streaming import statements as SS


def _land(df, landing: str, cond) -> None:
    df.where(cond).write.mode("append").parquet(landing)


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _batch_versions(t: Tables):
    acc = t.account_users.select("account_id", "my_user_id", "self_user_id", "partner_user_id")
    return FS.version_rows(t.feed_expenses, acc)


def test_feed_streams_match_batch_under_reordered_arrivals(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="feed-stream-")
    landing, state_m, state_s = (os.path.join(root, n) for n in ("landing", "mirror", "monthly"))
    # Newest versions arrive first; older versions of the same ids arrive later and must lose.
    cut = t.feed_expenses.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    late = F.unix_micros("updated_at") < F.lit(cut)
    _land(t.feed_expenses, landing, ~late)
    FS.feed_stream_sync(spark, landing, t.account_users, state_m)
    FS.monthly_spend_stream(spark, landing, t.account_users, state_s)
    _land(t.feed_expenses, landing, late)
    # A replayed page: the same rows land again in a new file.
    _land(t.feed_expenses, landing, F.col("id") % 7 == 0)
    mirror = FS.feed_stream_sync(spark, landing, t.account_users, state_m)
    months = FS.monthly_spend_stream(spark, landing, t.account_users, state_s)

    v = _batch_versions(t)
    _same(mirror, FS.feed_mirror(v))
    live = FS.latest_by_id(v).where(~F.col("deleted") & F.col("date").isNotNull())
    expected = live.groupBy("account_id", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum("signed_owed").cast("decimal(18,2)").alias("owed"), F.count(F.lit(1)).alias("expenses")
    )
    _same(months, expected)


def test_monthly_spend_snapshots_keep_totals(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="monthly-snap-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    # Several files, one per micro-batch, with the newest versions first and a replayed page, so
    # that snapshots (every second batch) are taken both between and across restarts.
    cut = t.feed_expenses.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    late = F.unix_micros("updated_at") < F.lit(cut)
    for part in range(3):
        _land(t.feed_expenses, landing, ~late & (F.col("id") % 3 == part))
    FS.monthly_spend_stream(spark, landing, t.account_users, state, max_files_per_trigger=1, snapshot_every=2)
    for part in range(2):
        _land(t.feed_expenses, landing, late & (F.col("id") % 2 == part))
    _land(t.feed_expenses, landing, F.col("id") % 7 == 0)
    months = FS.monthly_spend_stream(spark, landing, t.account_users, state, max_files_per_trigger=1, snapshot_every=2)

    live = FS.latest_by_id(_batch_versions(t)).where(~F.col("deleted") & F.col("date").isNotNull())
    expected = live.groupBy("account_id", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum("signed_owed").cast("decimal(18,2)").alias("owed"), F.count(F.lit(1)).alias("expenses")
    )
    _same(months, expected)


def test_export_stream_never_exports_twice(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="export-stream-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    half = F.col("id") % 2 == 0
    _land(t.feed_expenses, landing, half)
    first = FS.export_stream_incremental(spark, landing, t.account_users, t.export_marks, state).count()
    _land(t.feed_expenses, landing, ~half)
    _land(t.feed_expenses, landing, half)
    out = FS.export_stream_incremental(spark, landing, t.account_users, t.export_marks, state)
    assert out.count() >= first
    assert out.groupBy("id").count().where("count > 1").count() == 0
    assert out.groupBy("account_id", "fingerprint").count().where("count > 1").count() == 0
    marks = t.export_marks
    ids = marks.where("kind = 'id'").select("account_id", F.col("value").alias("v"))
    assert out.select("account_id", F.col("id").cast("string").alias("v")).join(ids, ["account_id", "v"]).count() == 0


def test_statement_stream_equals_batch_import_with_restarts(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="stmt-stream-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    bounds = t.statement_lines.select(F.unix_micros("file_ts").cast("double").alias("t")).approxQuantile("t", [0.4, 0.8], 0.0)
    ts = F.unix_micros("file_ts").cast("double")
    for cond in (ts < bounds[0], (ts >= bounds[0]) & (ts < bounds[1]), ts >= bounds[1]):
        _land(t.statement_lines, landing, cond)
        SS.statement_stream_import(spark, landing, small_dir, state)
    # An exact replay of files already consumed adds nothing.
    _land(t.statement_lines, landing, ts < bounds[0])
    streamed = SS.stream_import_results(SS.statement_stream_import(spark, landing, small_dir, state))
    batch = statement_import(spark, small_dir, out_dir=os.path.join(root, "batch")).select(*SS.STREAM_RESULT_COLUMNS)
    assert set(SS.STREAM_RESULT_COLUMNS) <= set(IMPORT_COLUMNS)
    _same(streamed, batch)


def test_a_new_identity_is_added_by_its_first_line_only(spark):
    lines = spark.createDataFrame(
        [
            (1, "b.csv", 0, 2, "new", False), (1, "a.csv", 1, 2, "new", False), (1, "a.csv", 2, 2, "new", True),
            (1, "a.csv", 3, 2, "earlier", False), (1, "a.csv", 4, 2, "ledger", False), (1, "a.csv", 5, 2, "feed", False),
            (None, "a.csv", 6, 2, "new", False), (None, "a.csv", 7, 2, "new", False),
        ],
        "account_id long, source_file string, row_no long, file_ts long, import_ref string, is_credit boolean",
    )
    identity = "identity struct<account_id: long, ref: string, is_credit: boolean>"
    known = spark.createDataFrame([((1, "ledger", False), "db_exists"), ((1, "feed", False), "remote_exists")], f"{identity}, known string")
    fresh = spark.createDataFrame([((1, "new", False),), ((1, "new", True),), ((1, "feed", False),), ((None, "new", False),)], identity)
    judged = SS.with_arrival_status(lines, fresh, known)
    assert judged.columns == [*lines.columns, "status"]
    assert {(r.source_file, r.row_no): r.status for r in judged.collect()} == {
        ("b.csv", 0): "db_exists", ("a.csv", 1): "added", ("a.csv", 2): "added", ("a.csv", 3): "db_exists",
        ("a.csv", 4): "db_exists", ("a.csv", 5): "remote_exists", ("a.csv", 6): "added", ("a.csv", 7): "db_exists",
    }


def test_expenses_share_the_keys_of_the_monthly_state(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    accounts = spark.createDataFrame([(1, 10, 11, 12)], "account_id long, my_user_id long, self_user_id long, partner_user_id long")

    def land(ids, day, hour, owed, deleted=None):
        users = [(10, "Me", "9.00", owed)]
        rows = [(i, 1, f"{day}T00:00:00Z", "Lunch", "9.00", None, "Food", deleted, users) for i in ids]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FS.FEED_SCHEMA if f.name != "updated_at")
        pages = spark.createDataFrame(rows, schema).withColumn("updated_at", F.lit(f"2025-05-01 0{hour}:00:00").cast("timestamp"))
        pages.select(*FS.FEED_SCHEMA.names).write.mode("append").parquet(landing)
        months = FS.monthly_spend_stream(spark, landing, accounts, state, buckets=4)
        return {r.year_month: (float(r.owed), r.expenses) for r in months.collect()}

    assert land(range(40), "2025-01-05", 2, "2.00") == {"2025-01": (80.0, 40)}
    # Ten move to another month, then older versions arrive, then five are deleted.
    assert land(range(10), "2025-02-05", 3, "3.00") == {"2025-01": (60.0, 30), "2025-02": (30.0, 10)}
    assert land(range(20), "2025-03-05", 1, "5.00") == {"2025-01": (60.0, 30), "2025-02": (30.0, 10)}
    assert land(range(5), "2025-02-05", 4, "3.00", "2025-05-01T04:00:00Z") == {"2025-01": (60.0, 30), "2025-02": (15.0, 5)}
    kept = spark.read.format("statestore").option("stateVarName", "latest").load(f"{state}/checkpoint")
    assert kept.count() <= 4
