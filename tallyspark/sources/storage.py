"""Versioned table sinks.

Jobs never overwrite a path that their own plan reads. Each write goes to a fresh version
folder under the job's storage root, and the job reads the written version back, which also
cuts the lineage of long plans. The storage root is, in order: an explicit ``out_dir``
argument, the session setting ``tallyspark.storage.dir``, the cluster's shared
``spark.checkpoint.dir``, or the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "tallyspark.storage.dir"


def storage_root(spark: SparkSession, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    own = spark.conf.get(STORAGE_CONF, None)
    if own:
        return own.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return shared.rstrip("/") + "/tallyspark"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyspark"


def new_version_path(spark: SparkSession, table: str, out_dir: str | None = None) -> str:
    """A fresh, never-used folder for one version of ``table``."""
    return f"{storage_root(spark, out_dir)}/{table}/v_{uuid.uuid4().hex}"


def write_version(
    df: DataFrame,
    table: str,
    out_dir: str | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written data, read back."""
    spark = df.sparkSession
    path = new_version_path(spark, table, out_dir)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)
    r = spark.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        r = r.option("header", True)
    return r.load(path).select(*df.columns)


def append_to(df: DataFrame, table: str, out_dir: str | None = None, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the single growing folder of ``table`` (logs, archives, outboxes)."""
    spark = df.sparkSession
    path = f"{storage_root(spark, out_dir)}/{table}"
    w = df.write.mode("append").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path
