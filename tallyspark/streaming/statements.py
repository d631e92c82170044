"""Statement import as a stream: every file once, each line judged when it arrives.

Identity of a line is its account, reference and credit flag. The state store keeps the identities seen,
so a batch learns which of its own are new without reading earlier results again, however long the stream
has run. The identities of ledger and feed are written once, when the stream starts, and joined to each batch.

Two kinds of landing are read: whole statement files of any profiled bank (``statement_file_stream``),
and Parquet files holding lines in the ``statement_lines`` layout (``statement_stream_import``). Files or
lines that land again are dropped by a streaming ``dropDuplicates``.

No watermark: lines of any date are accepted. Within a batch, arrival order is file time, then
file, then row, as in the batch import. Every write is keyed by batch id (see ``state``), and the
source's checkpoint makes a restart resume with the files not yet consumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tallyspark.operators import imports as I
from tallyspark.operators.ledger import refund_postings_for
from tallyspark.operators.statements import bank_of
from tallyspark.plans.common import DEFAULT_YEAR
from tallyspark.sources.landing import file_records, with_profile
from tallyspark.sources.tables import Tables
from tallyspark.streaming.state import BATCH, BatchLog, run_available, use_rocksdb_state

LINE_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("source_file", StringType()),
        StructField("row_no", LongType()),
        StructField("posted_date", StringType()),
        StructField("description", StringType()),
        StructField("extended_details", StringType()),
        StructField("category", StringType()),
        StructField("amount", StringType()),
        StructField("reference_number", StringType()),
        StructField("payee", StringType()),
        StructField("address", StringType()),
        StructField("file_ts", TimestampType()),
    ]
)

FILE_SCHEMA = "account_id long, source_file string, file_ts timestamp, content string"
HISTORY = """account_id long, source_file string, source_type string, run_ts timestamp, records_attempted long,
records_imported long, records_skipped long, records_failed long, error_message string"""

STREAM_RESULT_COLUMNS = [
    "account_id", "source_file", "row_no", "date", "description", "amount", "is_credit", "cc_reference_id",
    "category_id", "subcategory_id", "status",
]



def read_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over landed statement lines (Parquet, oldest files first)."""
    r = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(landing_dir)


def arrivals(parsed: DataFrame) -> DataFrame:
    """A stream of distinct parsed lines as ``line``, and next to them each ``identity`` once, in the batch that
    brings its first line.

    One streaming ``dropDuplicates`` passes every line, told apart by its place, and the first row of each identity.
    """
    tracked = F.col("reason").isNull() & F.col("drop_reason").isNull() & F.col("import_ref").isNotNull()
    parts = {"place": F.struct("source_file", "row_no"), "identity": identity_of(F.col("import_ref")), "line": F.struct(*parsed.columns)}
    row = lambda *held: F.struct(*[F.when(F.lit(name in held), part).alias(name) for name, part in parts.items()])
    rows = F.when(tracked, F.array(row("place", "line"), row("identity"))).otherwise(F.array(row("place", "line")))
    return parsed.select(F.inline(rows)).dropDuplicates(["place", "identity"]).drop("place")


def identity_of(ref: Column) -> Column:
    return F.struct(F.col("account_id"), ref.alias("ref"), F.col("is_credit"))


def known_identities(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """The ``identity`` of each stored ledger row and expense with the ``known`` status that its lines get."""
    held = I.ledger_keys(ledger).withColumn("stored", F.lit(True)).unionByName(I.feed_keys(feed).withColumn("stored", F.lit(False)))
    # A flag is aggregated by hash, where the status as text would have all rows sorted.
    known = F.when(F.max("stored"), "db_exists").otherwise("remote_exists")
    return held.where("ref IS NOT NULL").groupBy(identity_of(F.col("ref")).alias("identity")).agg(known.alias("known"))


def with_arrival_status(lines: DataFrame, fresh: DataFrame, known: DataFrame) -> DataFrame:
    """``status`` for a batch's lines with a reference: that of their identity if it is ``known``; else the
    first line of a ``fresh`` identity is added, and all others are db_exists."""
    order = F.struct(*I.ORDER_KEY)
    lines = lines.withColumn("identity", identity_of(F.col("import_ref")))
    firsts = lines.groupBy("identity").agg(F.min(order).alias("_first"))
    firsts = firsts.join(known, "identity", "left").join(fresh.withColumn("_fresh", F.lit(True)), "identity", "left")
    added = F.when(F.col("_fresh") & (F.col("_first") == order), "added")
    judged = lines.join(firsts, "identity").withColumn("status", F.coalesce("known", added, F.lit("db_exists")))
    return judged.drop("identity", "known", "_first", "_fresh")


def file_history(lines: DataFrame, results: DataFrame) -> DataFrame:
    """One row per file: what its import brought, what was skipped and what failed.

    ``results`` has all lines but noise; files without any line have a row with ``row_no`` -1 in ``lines``."""
    columns = ["account_id", "source_file", "row_no", "file_ts", "status"]
    others = lines.where("row_no < 0 OR drop_reason IS NOT NULL").withColumn("status", F.lit("noise"))
    tally = lambda cond: F.count(F.when((F.col("row_no") >= 0) & cond, 1))
    return results.select(*columns).unionByName(others.select(*columns)).groupBy("account_id", "source_file").agg(
        F.first(bank_of(F.col("source_file"))).alias("source_type"),
        F.max("file_ts").alias("run_ts"),
        tally(F.lit(True)).alias("records_attempted"),
        tally(F.col("status") == "added").alias("records_imported"),
        tally(~F.col("status").isin("added", "error")).alias("records_skipped"),
        tally(F.col("status") == "error").alias("records_failed"),
    )


def import_stream(lines: DataFrame, tables_dir: str, state_dir: str, name: str, default_year: int = DEFAULT_YEAR, profiled: bool = False) -> DataFrame:
    """Import a stream of distinct lines as far as they have landed; returns every import result of the
    stream so far. ``profiled`` says that the lines are ``file_records``.

    Under ``state_dir``, each batch adds to ``import_results``, ``ledger_appends``, ``postings`` (charges),
    ``refund_postings`` (credits), ``rejects`` (lines), ``postings_rejects`` and ``import_log`` (files).
    """
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    t = Tables(spark, tables_dir)
    parsed = I.parse_lines(lines, default_year, any_bank=profiled, distinct=True)
    arriving, start = arrivals(parsed), known_identities(t.ledger_rows, t.feed_expenses)

    def outputs(own: DataFrame) -> dict[str, DataFrame]:
        """What follows from import results."""
        rows = I.statement_to_ledger(own)
        posts = I.expense_postings(own, t.account_users)
        return {
            "ledger_appends": rows,
            "postings": posts.where("NOT rejected"),
            "postings_rejects": posts.where("rejected"),
            "refund_postings": refund_postings_for(rows.where("is_refund"), t.account_users),
            "rejects": own.where("status = 'error'"),
        }

    def imported(own: DataFrame, known: DataFrame) -> DataFrame:
        fresh = own.where("identity IS NOT NULL").select("identity")
        status = lambda kept: with_arrival_status(kept, fresh, known)
        lines = own.where("line IS NOT NULL").select("line.*").where("row_no >= 0")
        return I.results_of(lines, status, t.merchant_lookup, t.issuer_categories, t.category_rules, t.category_tree)

    def history(own: DataFrame, imports: DataFrame) -> DataFrame:
        files = file_history(own.where("line IS NOT NULL").select("line.*"), imports)
        if profiled:
            return with_profile(files, t.bank_profiles).withColumnRenamed("reason", "error_message").drop("bank", "profile")
        return files.withColumn("error_message", F.lit(None).cast("string"))

    made = lambda table, schema: BatchLog(spark, f"{state_dir}/{table}", schema)
    none = lambda df: spark.createDataFrame([], df.schema)
    seen, stored = made("lines", arriving.schema), made("known_identities", start.schema)
    results = made("import_results", imported(none(arriving), none(start)).schema)
    no_results = spark.createDataFrame([], results.schema).drop(BATCH)
    files = made("import_log", history(none(arriving), no_results).schema)
    logs = {table: made(table, rows.schema) for table, rows in outputs(no_results).items()}

    def batch(fresh: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            stored.write(start, batch_id)
        seen.write(fresh, batch_id)
        own = seen.read_batch(batch_id)
        results.write(imported(own, stored.read_batch(0)), batch_id)
        imports = results.read_batch(batch_id)
        # Small tables that do not depend on each other, so they are written side by side.
        writes = [(files, history(own, imports)), *[(logs[table], rows) for table, rows in outputs(imports).items()]]
        with ThreadPoolExecutor(len(writes)) as pool:
            for written in [pool.submit(log.write, rows, batch_id) for log, rows in writes]:
                written.result()

    run_available(arriving.writeStream.outputMode("append").foreachBatch(batch), f"{state_dir}/checkpoint", name)
    return results.read().drop(BATCH)


def statement_stream_import(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    state_dir: str,
    default_year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Import the Parquet files of statement lines that have landed since the last run; returns every
    import result of the stream so far (one per line, by source file and row)."""
    # Copies of a line (same file and row) are the same line: the first arrival is imported.
    lines = read_lines(spark, landing_dir, max_files_per_trigger).dropDuplicates(["source_file", "row_no"])
    return import_stream(lines, tables_dir, state_dir, "statement_stream_import", default_year)


def statement_file_stream(files: DataFrame, tables_dir: str, state_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Import whole statement files of every profiled bank that have landed since the last run; returns
    every import result of the stream so far.

    ``files`` is a stream of source_file, account_id, file_ts and content, such as
    ``read_statement_files(..., stream=True)`` gives. A path that was imported once is never imported again.
    """
    t = Tables(files.sparkSession, tables_dir)
    lines = file_records(files.dropDuplicates(["source_file"]), t.bank_profiles)
    results = import_stream(lines, tables_dir, state_dir, "statement_file_stream", default_year, profiled=True)
    at = I.IMPORT_COLUMNS.index("date")
    return results.select(*I.IMPORT_COLUMNS[:at], "bank", *I.IMPORT_COLUMNS[at:])


def import_history(spark: SparkSession, state_dir: str, source_type: str | None = None) -> DataFrame:
    """The files imported so far, newest first, from the log that the import keeps under ``state_dir``;
    of one bank only with a ``source_type``."""
    log = spark.read.schema(HISTORY).parquet(f"{state_dir}/import_log")
    if source_type:
        log = log.where(F.col("source_type") == source_type.lower())
    return log.drop(BATCH).orderBy(F.desc("run_ts"), "source_file")


def stream_import_results(results: DataFrame) -> DataFrame:
    return results.select(*STREAM_RESULT_COLUMNS)
