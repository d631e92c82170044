"""Line deduplication: drop lines that other documents hold too.

Lines are exploded, reduced to a 128-bit hash of their normalised form and counted by document.
Only hashes and positions are shuffled for that; the texts move once, when the flags of their
lines come back. A line that a third of the corpus holds is counted in partial aggregates and
joined as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, spare_names, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # ``translate`` looks up every character. In ASCII text ``lower`` changes the same ones, much faster.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    Lines end at ``\\n``. Where a key of at least ``min_chars`` characters occurs in at least
    ``min_docs`` documents, its lines stay only in the smallest ``doc_id`` that holds it. All rows
    and columns are kept. A null or empty text is one empty line. A document without ``doc_id`` is
    kept as it is. Rows that repeat a ``doc_id`` count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    row = F.xxhash64("text")
    # Keys are made before the lines become rows: a filter on them would have each made twice.
    keys = F.transform(F.split("text", "\n"), line_key)
    lines = whole.where("doc_id IS NOT NULL").select("doc_id", row.alias("_text"), F.posexplode(keys).alias("_at", "_line"))
    keyed = lines.where(F.char_length("_line") >= min_chars)
    keyed = keyed.select("doc_id", "_text", "_at", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit("line"), "_line").alias("_h2"))
    if min_docs > 2:
        holders = keyed.groupBy("_h1", "_h2", "doc_id").agg(F.lit(1).alias("_n")).groupBy("_h1", "_h2").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_n")).where(F.col("_n") >= min_docs)
    else:
        holders = keyed.groupBy("_h1", "_h2").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last" if min_docs == 2 else "true")
    repeated = keyed.join(holders.select("_h1", "_h2", "_first"), ["_h1", "_h2"]).where("doc_id > _first")
    text_hash, gone, parts, bounds = spare_names(docs, "text_hash", "dropped", "lines", "bounds")
    dropped = repeated.groupBy("doc_id", F.col("_text").alias(text_hash)).agg(F.sort_array(F.collect_set("_at")).alias(gone))
    joined = whole.withColumn(text_hash, row).join(dropped, ["doc_id", text_hash], "left").withColumn(parts, F.split("text", "\n"))
    # Kept lines are the stretches between dropped positions, so long documents stay linear.
    joined = joined.withColumn(bounds, F.concat(F.array(F.lit(-1)), F.col(gone), F.array(F.size(parts))))
    stretches = F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), lambda i: F.slice(parts, F.get(bounds, i - 1) + 2, F.get(bounds, i) - F.get(bounds, i - 1) - 1))
    kept = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    counts = {"n_lines": F.size(parts).cast("long"), "n_dropped": F.coalesce(F.array_size(gone), F.lit(0)).cast("long")}
    return joined.withColumns(counts).withColumn("text", kept).select(*docs.columns, *counts)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after line deduplication."""
    kept = dedup_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
