"""Structured Streaming jobs over landed expense-feed pages.

Pages land as Parquet files in the feed layout (one row per expense version). Each job reads
them with a file stream and handles every micro-batch in ``foreachBatch``:

* ``feed_stream_sync`` keeps a mirror of every feed expense seen and the ledger rows of these
  expenses: the version with the greatest ``updated_at`` wins, whatever the arrival order.
* ``monthly_spend_stream`` keeps per-account monthly owed totals; when a newer version of an
  expense arrives, its old contribution is subtracted and the new one added. The latest version
  per expense is kept in Spark's state store (``transformWithStateInPandas``).
* ``export_stream_incremental`` exports new live expenses once, never re-exporting an id or a
  fingerprint already exported (earlier in the stream or in the stored export marks). The
  latest version per expense is a streaming ``max_by`` aggregation in the state store.

No watermark is used: versions of any age are accepted, and the latest-version rule makes the
result independent of arrival order. Per-key state lives in the RocksDB state store, committed
with each batch; outputs are kept in batch-keyed logs (see ``state``), so each batch writes only
its own rows and a re-run batch replaces them. The checkpoint makes a restart resume with the
files not yet consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyspark.functions import MONEY, fingerprint, parse_feed_date, parse_strict_decimal, strip_ws
from tallyspark.operators.feed import flatten_shares, is_deleted, latest_versions
from tallyspark.operators.sync import upsert_expenses
from tallyspark.streaming.state import BATCH, BatchLog, run_available, use_rocksdb_state

FEED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("account_id", LongType()),
        StructField("date", StringType()),
        StructField("description", StringType()),
        StructField("cost", StringType()),
        StructField("details", StringType()),
        StructField("category", StringType()),
        StructField("deleted_at", StringType()),
        StructField("updated_at", TimestampType()),
        StructField(
            "users",
            ArrayType(
                StructType(
                    [
                        StructField("user_id", LongType()),
                        StructField("first_name", StringType()),
                        StructField("paid", StringType()),
                        StructField("owed", StringType()),
                    ]
                )
            ),
        ),
    ]
)

VERSION_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("account_id", LongType()),
        StructField("date", DateType()),
        StructField("merchant", StringType()),
        StructField("description", StringType()),
        StructField("amount", MONEY),
        StructField("my_paid", MONEY),
        StructField("my_owed", MONEY),
        StructField("signed_owed", MONEY),
        StructField("participant_names", StringType()),
        StructField("split_type", StringType()),
        StructField("deleted", BooleanType()),
        StructField("updated_at", TimestampType()),
    ]
)

MIRROR_COLUMNS = [
    "feed_id", "account_id", "date", "merchant", "my_paid", "my_owed", "participant_names", "split_type", "deleted", "updated_at",
]


def read_feed_pages(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over landed feed pages (Parquet in the feed layout)."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(landing_dir)


def version_rows(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed mirror row of the latest version of each expense in ``pages``."""
    return typed_versions(latest_versions(pages), accounts)


def typed_versions(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed mirror row of every version in ``pages``, row by row (so it can feed a stateful
    streaming aggregation)."""
    return mirror_rows(flat_versions(pages, accounts))


def flat_versions(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every version in ``pages`` with typed fields and my shares."""
    typed = pages.select(
        "id",
        "account_id",
        parse_feed_date(F.col("date")).alias("date"),
        "description",
        parse_strict_decimal(F.col("cost")).alias("cost"),
        F.coalesce(F.col("details"), F.lit("")).alias("details"),
        "category",
        "deleted_at",
        "updated_at",
        "users",
    )
    return flatten_shares(typed, accounts)


def mirror_rows(flat: DataFrame) -> DataFrame:
    return flat.select(
        F.col("id").alias("feed_id"),
        "account_id",
        "date",
        strip_ws(F.col("description")).alias("merchant"),
        "description",
        F.abs(F.col("cost")).cast(MONEY).alias("amount"),
        "my_paid",
        "my_owed",
        F.when(F.col("is_refund"), -F.abs(F.col("my_owed"))).otherwise(F.col("my_owed")).cast(MONEY).alias("signed_owed"),
        "participant_names",
        "split_type",
        is_deleted(F.col("deleted_at")).alias("deleted"),
        "updated_at",
    )


def latest_by_id(versions: DataFrame) -> DataFrame:
    """One row per feed id: its version with the greatest ``updated_at`` (partial aggregation
    before the shuffle, so a hot id or account never lands whole in one task)."""
    cols = [c for c in versions.columns if c not in ("feed_id", BATCH)]
    w = versions.groupBy("feed_id").agg(F.max_by(F.struct(*cols), "updated_at").alias("v"))
    return w.select("feed_id", *[F.col("v." + c).alias(c) for c in cols])


def _accounts(spark: SparkSession, accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "my_user_id", "self_user_id", "partner_user_id")


# --------------------------------------------------------------------------- feed mirror


def feed_stream_sync(
    spark: SparkSession,
    landing_dir: str,
    accounts: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Consume the feed pages that have landed and return the mirror of every expense seen.

    Each batch appends the latest version per id of its pages to the version log; the mirror is
    the latest version per id over the log. With a ``ledger``, each batch also upserts the ledger
    rows of its expenses, which ``synced_ledger`` reads. Pass the same ledger in every run.
    """
    log = BatchLog(spark, f"{state_dir}/versions", VERSION_SCHEMA)
    rows = ledger_log(ledger, state_dir) if ledger is not None else None
    acc = _accounts(spark, accounts)

    def batch(pages: DataFrame, batch_id: int) -> None:
        flat = flat_versions(latest_versions(pages), acc)
        log.write(mirror_rows(flat), batch_id)
        if rows is not None:
            rows.write(upsert_expenses(ledger, flat), batch_id)

    w = read_feed_pages(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(batch)
    run_available(w, f"{state_dir}/checkpoint", "feed_stream_sync")
    return feed_mirror(log.read())


def feed_mirror(versions: DataFrame) -> DataFrame:
    return latest_by_id(versions).select(*MIRROR_COLUMNS)


def ledger_log(ledger: DataFrame, state_dir: str) -> BatchLog:
    """Ledger rows that the batches upserted; ``updated_at`` is the time of the version behind a row."""
    return BatchLog(ledger.sparkSession, f"{state_dir}/ledger", ledger.schema)


def synced_ledger(ledger: DataFrame, state_dir: str) -> DataFrame:
    """``ledger`` as ``feed_stream_sync`` left it: per feed id seen, the row of its latest version;
    all other rows keep their values."""
    rows = latest_by_id(ledger_log(ledger, state_dir).read())
    # Rows without feed id, a large share of the ledger, stay out of the join.
    linked = ledger.where("feed_id IS NOT NULL").join(rows, "feed_id", "left_anti")
    return ledger.where("feed_id IS NULL").unionByName(linked).unionByName(rows)


# --------------------------------------------------------------------------- monthly owed totals

MONTH_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("year_month", StringType()),
        StructField("owed_cents", LongType()),
        StructField("priced", LongType()),
        StructField("expenses", LongType()),
    ]
)

# Contribution changes leave the state operator as plain integers: month as yyyymm, owed in
# cents (0 when unknown) and whether it was known. Integer columns cross the Arrow boundary far
# faster than decimals, timestamps and strings, and integer sums stay exact.
CHANGE_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("month", LongType()),
        StructField("owed_cents", LongType()),
        StructField("priced", LongType()),
        StructField("expenses", LongType()),
    ]
)
CONTRIBUTION = ["feed_id", "updated_us", "account_id", "month", "owed_cents", "priced", "live"]
UNKNOWN = -(2**63)  # stands for null where only integers go


def version_row_columns(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed contribution of every landed version, row by row (no aggregation, so it can feed
    a stateful streaming operator): id, time in microseconds, account, month as yyyymm,
    refund-signed owed in cents, whether owed is known, liveness."""
    typed = pages.select(
        "id",
        "account_id",
        parse_feed_date(F.col("date")).alias("date"),
        "description",
        parse_strict_decimal(F.col("cost")).alias("cost"),
        F.coalesce(F.col("details"), F.lit("")).alias("details"),
        "category",
        "deleted_at",
        "updated_at",
        "users",
    )
    flat = flatten_shares(typed, accounts)
    signed = F.when(F.col("is_refund"), -F.abs(F.col("my_owed"))).otherwise(F.col("my_owed")).cast(MONEY)
    return flat.select(
        F.col("id").alias("feed_id"),
        F.unix_micros("updated_at").alias("updated_us"),
        "account_id",
        (F.year("date") * 100 + F.month("date")).cast("bigint").alias("month"),
        F.coalesce((signed * 100).cast("bigint"), F.lit(0).cast("bigint")).alias("owed_cents"),
        signed.isNotNull().cast("bigint").alias("priced"),
        (~is_deleted(F.col("deleted_at")) & F.col("date").isNotNull()).alias("live"),
    )


def latest_contribution_processor():
    """``transformWithStateInPandas`` processor keyed by buckets of expense ids.

    Its value state holds the contribution of the latest version of each of the bucket's expenses, as rows
    of integers. When a newer version arrives, the old contribution is taken out (owed, priced and one
    expense subtracted) and the new one put in; older or repeated versions change nothing. The class is
    defined inside this function so that it travels to the executors by value.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor

    columns = CONTRIBUTION

    class LatestContribution(StatefulProcessor):
        def init(self, handle):
            self.latest = handle.getValueState("latest", "contributions binary")

        def handleInputRows(self, key, rows, timerValues):
            stored = bytes(self.latest.get()[0]) if self.latest.exists() else b""
            held = np.frombuffer(stored, np.int64).reshape(-1, len(columns))
            versions = np.concatenate([held, *[some[columns].to_numpy(np.int64) for some in rows]])
            # By id and time; of versions with equal times the one seen first comes last and stays.
            order = np.lexsort((-np.arange(len(versions)), versions[:, 1], versions[:, 0]))
            ids = versions[order, 0]
            best = order[np.append(ids[1:] != ids[:-1], True)]
            new = versions[best[best >= len(held)]]
            if not len(new):
                return
            self.latest.update((versions[best].tobytes(),))
            old = held[np.isin(held[:, 0], new[:, 0])]
            changes = []
            for sign, some in ((-1, old), (1, new)):
                live = pd.DataFrame(some[some[:, 6] == 1][:, 2:], columns=["account_id", "month", "owed_cents", "priced", "expenses"])
                live[["owed_cents", "priced", "expenses"]] *= sign
                changes.append(live)
            yield pd.concat(changes).groupby(["account_id", "month"], as_index=False).sum()

        def close(self):
            pass

    return LatestContribution()


def monthly_spend_stream(
    spark: SparkSession,
    landing_dir: str,
    accounts: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 32,
    buckets: int = 1024,
) -> DataFrame:
    """Consume landed feed pages and return the monthly owed totals per account.

    The latest version of every expense lives in Spark's state store (``transformWithStateInPandas``).
    Expenses share ``buckets``, since each key of a stateful operator costs calls of its own; the number
    stays the same as long as a state folder is used. The operator's output, the contribution changes,
    is summed per account and month in ``foreachBatch`` and added to
    the month rows the batch touches; those rows are written to the month log, keyed by batch.
    Every ``snapshot_every``-th batch writes all months instead, and reads start at the latest
    snapshot, so a batch reads at most one snapshot and ``snapshot_every`` batches of the log,
    however long the stream has run.

    ``transformWithStateInPandas`` needs the RocksDB state store (see ``use_rocksdb_state``).
    """
    use_rocksdb_state(spark)
    months = BatchLog(spark, f"{state_dir}/monthly_spend", MONTH_SCHEMA)
    acc = _accounts(spark, accounts)
    rows = version_row_columns(read_feed_pages(spark, landing_dir, max_files_per_trigger), acc)
    rows = rows.select(*[F.coalesce(F.col(c).cast("bigint"), F.lit(UNKNOWN)).alias(c) for c in CONTRIBUTION])
    keyed = rows.withColumn("bucket", F.pmod(F.xxhash64("feed_id"), F.lit(buckets))).groupBy("bucket")
    changes = keyed.transformWithStateInPandas(latest_contribution_processor(), CHANGE_SCHEMA, "Update", "None")
    changes = changes.withColumn("account_id", F.nullif("account_id", F.lit(UNKNOWN)))

    def batch(delta: DataFrame, batch_id: int) -> None:
        d = _month_totals(delta)
        keys = ["account_id", "year_month"]
        sums = ["owed_cents", "priced", "expenses"]
        current = _latest_month_rows(_since_snapshot(months, batch_id, snapshot_every))
        p = current.join(d.select(*keys), keys, "left_semi").select(*keys, *[F.col(c).alias("p_" + c) for c in sums])
        j = d.join(p, keys, "left")
        touched = j.select(*keys, *[(F.coalesce("p_" + c, F.lit(0)) + F.col(c)).cast("bigint").alias(c) for c in sums])
        if (batch_id + 1) % snapshot_every == 0:
            touched = touched.unionByName(current.join(d.select(*keys), keys, "left_anti"))
        months.write(touched, batch_id)

    w = changes.writeStream.outputMode("update").foreachBatch(batch)
    run_available(w, f"{state_dir}/checkpoint", "monthly_spend_stream")
    return monthly_spend_table(months.read())


def _since_snapshot(log: BatchLog, batch_id: int, every: int) -> DataFrame:
    """Rows of batches before ``batch_id``, from the latest snapshot batch on (snapshots are the
    batches ``b`` with ``(b + 1) % every == 0``, each holding every month)."""
    start = (batch_id // every) * every - 1
    rows = log.read(before=batch_id)
    return rows.where(F.col(BATCH) >= F.lit(start)) if start >= 0 else rows


def _month_totals(changes: DataFrame) -> DataFrame:
    ym = F.format_string("%04d-%02d", (F.col("month") / 100).cast("int"), (F.col("month") % 100).cast("int"))
    return changes.groupBy("account_id", ym.alias("year_month")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("owed_cents", "priced", "expenses")]
    )


def _latest_month_rows(month_rows: DataFrame) -> DataFrame:
    """The latest written row of every month (months emptied by later versions included)."""
    cur = month_rows.groupBy("account_id", "year_month").agg(F.max_by(F.struct("owed_cents", "priced", "expenses"), BATCH).alias("m"))
    return cur.select("account_id", "year_month", "m.owed_cents", "m.priced", "m.expenses")


def monthly_spend_table(month_rows: DataFrame) -> DataFrame:
    """Current monthly totals: owed (unknown when no live expense of the month has a known
    share) and the number of live expenses, leaving out emptied months."""
    cur = _latest_month_rows(month_rows).where(F.col("expenses") > 0)
    owed = F.when(F.col("priced") > 0, F.col("owed_cents").cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    return cur.select("account_id", "year_month", owed.alias("owed"), "expenses")


# --------------------------------------------------------------------------- incremental export

EXPORT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("account_id", LongType()),
        StructField("date", DateType()),
        StructField("amount", MONEY),
        StructField("description", StringType()),
        StructField("fingerprint", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)
MARK_SCHEMA = StructType([StructField("account_id", LongType()), StructField("kind", StringType()), StructField("value", StringType())])


def export_candidates(winners: DataFrame) -> DataFrame:
    """Live expenses in which I paid or owe something, with their fingerprint."""
    c = winners.where(~F.col("deleted") & ((F.col("my_paid") != 0) | (F.col("my_owed") != 0)))
    return c.select(
        F.col("feed_id").alias("id"),
        "account_id",
        "date",
        "amount",
        "description",
        fingerprint(F.col("date"), F.col("amount"), F.col("description")).alias("fingerprint"),
        "updated_at",
    )


def new_exports(candidates: DataFrame, marks: DataFrame) -> DataFrame:
    """Candidates whose id and fingerprint were never exported for the account; of candidates
    sharing a fingerprint, the first by updated_at then id."""
    ids = marks.where(F.col("kind") == "id").select("account_id", F.col("value").alias("_idtext")).distinct()
    fps = marks.where(F.col("kind") == "fingerprint").select("account_id", F.col("value").alias("fingerprint")).distinct()
    c = candidates.withColumn("_idtext", F.col("id").cast("string"))
    c = c.join(ids, ["account_id", "_idtext"], "left_anti").join(fps, ["account_id", "fingerprint"], "left_anti").drop("_idtext")
    first = c.groupBy("account_id", "fingerprint").agg(F.min(F.struct("updated_at", "id")).alias("_f"))
    return c.join(first, ["account_id", "fingerprint"]).where(F.col("_f.id") == F.col("id")).drop("_f")


def export_stream_incremental(
    spark: SparkSession,
    landing_dir: str,
    accounts: DataFrame,
    stored_marks: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed feed pages and export each new live expense exactly once.

    The latest version of every expense is a streaming ``max_by`` aggregation keyed by expense
    id, kept in the state store; in update mode each batch receives the current latest version
    of just the ids it touched, and writes them to the winners log once (so the stateful step
    runs once per batch). The export state is the stored marks plus the marks log of this
    stream; an id exported in one batch is never exported again, even when a later version of
    it arrives.
    """
    use_rocksdb_state(spark)
    versions = BatchLog(spark, f"{state_dir}/winners", VERSION_SCHEMA)
    exports = BatchLog(spark, f"{state_dir}/exported", EXPORT_SCHEMA)
    marks = BatchLog(spark, f"{state_dir}/export_marks", MARK_SCHEMA)
    acc = _accounts(spark, accounts)
    base_marks = stored_marks.select("account_id", "kind", "value")
    latest = latest_by_id(typed_versions(read_feed_pages(spark, landing_dir, max_files_per_trigger), acc))

    def batch(touched: DataFrame, batch_id: int) -> None:
        versions.write(touched, batch_id)
        winners = versions.read_batch(batch_id)
        known = base_marks.unionByName(marks.read(before=batch_id).drop(BATCH))
        exports.write(new_exports(export_candidates(winners), known), batch_id)
        out = exports.read_batch(batch_id)
        new_marks = out.select("account_id", F.lit("id").alias("kind"), F.col("id").cast("string").alias("value")).unionByName(
            out.select("account_id", F.lit("fingerprint").alias("kind"), F.col("fingerprint").alias("value"))
        )
        marks.write(new_marks, batch_id)

    w = latest.writeStream.outputMode("update").foreachBatch(batch)
    run_available(w, f"{state_dir}/checkpoint", "export_stream_incremental")
    return exports.read().select(*[f.name for f in EXPORT_SCHEMA.fields if f.name != "updated_at"])
