"""Batch-keyed logs: the durable state of the streaming jobs.

Structured Streaming's ``foreachBatch`` runs each micro-batch at least once. Every write here
goes to the partition ``batch_id=<n>`` of a Parquet log with dynamic partition overwrite, so a
re-run of batch ``n`` (after a lost executor or a restart) replaces its own earlier output and
never doubles it. Reads of "everything before this batch" prune on ``batch_id < n``, so a
replayed batch never sees its own partial output.

The logs live under a state folder that the caller passes in; on a cluster that must be shared
storage (the same kind of place as ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


class BatchLog:
    """An append-only Parquet table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType([f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, LongType(), False)])
        # Makes the folder with no rows, so that reads before the first batch see an empty table; later does nothing.
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy(BATCH).parquet(self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the partition of ``batch_id`` with ``df`` (idempotent per batch)."""
        cols = [f.name for f in self.schema.fields if f.name != BATCH]
        (
            df.select(*cols)
            .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of batches before ``before``."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH) < F.lit(before))
        return df

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Switch the session's streaming state store to RocksDB when another provider is set.

    RocksDB keeps state on local disk and off the JVM heap, so state that grows with the stream
    (one entry per expense id or statement line) does not have to fit in executor memory, and it
    is required by ``transformWithState``. A query records its provider in its checkpoint, so a
    stream restarted from an older checkpoint keeps the provider it started with.
    """
    if spark.conf.get(STATE_PROVIDER, None) != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def run_available(query_builder, checkpoint: str, name: str):
    """Start a stream that consumes every file present now, then stops; blocks until done.

    A later call with the same checkpoint consumes only files that arrived since.
    """
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
