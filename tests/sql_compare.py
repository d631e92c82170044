"""Run a job and its reference SQL (DuckDB) over one folder of tables and compare the rows."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def diff(df, con, sql: str) -> tuple[list, list, list, list]:
    """(spark columns, sql columns, rows only in Spark, rows only in SQL), compared as bags."""
    spark_rows = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    sql_rows = Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    return df.columns, cols, list((spark_rows - sql_rows).elements()), list((sql_rows - spark_rows).elements())
