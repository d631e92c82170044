"""Tables that jobs carry on from run to run.

A state folder holds what earlier runs wrote, next to a log that names the files making up each
table now. A run adds its files first and its log entries last, in one write, so a run that breaks
off changes nothing. Tables the log does not name are read as delivered.

A table with a ``date`` can be replaced a year at a time: a run that changes rows of one year writes that
year alone, and the others stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "run long, name string, path string, replaces boolean, year int"


def year_of_row() -> Column:
    """The year that a row is kept under; 0 without a date."""
    return F.coalesce(F.year("date"), F.lit(0))


def in_years(rows: DataFrame, years: list[int]) -> DataFrame:
    return rows.where(year_of_row().isin(years))


def without_years(rows: DataFrame, years: list[int]) -> DataFrame:
    return rows.where(~year_of_row().isin(years)) if years else rows


def _log(spark: SparkSession, state_dir: str) -> str:
    path = f"{state_dir.rstrip('/')}/log"
    # Makes the folder on the first run and does nothing later.
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(path)
    return path


def current(delivered: DataFrame, name: str, state_dir: str) -> DataFrame:
    """The table as earlier runs left it: the last whole replacement, or the delivered rows, and all later
    additions and replaced years."""
    spark = delivered.sparkSession
    entries = spark.read.schema(LOG).parquet(_log(spark, state_dir)).where(F.col("name") == name).orderBy("run").collect()
    whole = [e for e in entries if e.replaces and e.year is None][-1:]
    since = whole[0].run if whole else 0
    years = {e.year: e for e in entries if e.year is not None and e.run > since}
    newer = lambda run: tuple(sorted(y for y, e in years.items() if e.run > run))
    table = spark.read.parquet(whole[0].path) if whole else delivered
    schema, out = table.schema, without_years(table, list(newer(since)))
    added: dict[tuple[int, ...], list[str]] = {}
    for e in entries:
        if not e.replaces and e.run >= since:
            added.setdefault(newer(e.run), []).append(e.path)
    for gone, paths in added.items():
        out = out.unionByName(without_years(spark.read.schema(schema).parquet(*paths), list(gone)))
    for path in sorted({e.path for e in years.values()}):
        own = [y for y, e in years.items() if e.path == path]
        out = out.unionByName(spark.read.schema(f"{schema.toDDL()}, _year INT").parquet(path).where(F.col("_year").isin(own)).drop("_year"))
    return out


def commit(
    spark: SparkSession,
    state_dir: str,
    replaced: dict[str, DataFrame] | None = None,
    added: dict[str, DataFrame] | None = None,
    years: dict[str, tuple[DataFrame, list[int]]] | None = None,
) -> None:
    """Write new contents (``replaced``), new contents of some years (``years``) and new rows (``added``) of
    tables, and make all of them current at once."""
    log, entries = _log(spark, state_dir), []
    run = (spark.read.schema(LOG).parquet(log).agg(F.max("run")).first()[0] or 0) + 1
    new_path = lambda name: f"{state_dir.rstrip('/')}/{name}/v_{uuid.uuid4().hex}"
    for replaces, tables in ((True, replaced or {}), (False, added or {})):
        for name, rows in tables.items():
            path = new_path(name)
            rows.write.parquet(path)
            entries.append((run, name, path, replaces, None))
    for name, (rows, own) in (years or {}).items():
        if own:
            path = new_path(name)
            in_years(rows, own).withColumn("_year", year_of_row()).write.partitionBy("_year").parquet(path)
            entries += [(run, name, path, True, year) for year in own]
    if entries:
        types = ["bigint", "string", "string", "boolean", "int"]
        names = [part.split()[0] for part in LOG.split(", ")]
        rows = [F.struct(*[F.lit(value).cast(kind).alias(name) for name, kind, value in zip(names, types, entry)]) for entry in entries]
        spark.range(1).select(F.inline(F.array(*rows))).write.mode("append").parquet(log)
