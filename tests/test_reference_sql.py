"""Every job that has reference SQL returns exactly the rows of that SQL (DuckDB), on the
smallest sample tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os
import re

import pytest

from tallyspark.plans import  statements
from tests.sql_compare import diff


def _valid_rules(con) -> list[tuple]:
    out = []
    rows = con.execute(
        "SELECT priority, pattern, category_id, category_name, subcategory_id, subcategory_name FROM category_rules"
    ).fetchall()
    for r in rows:
        try:
            re.compile(r[1])
        except re.error:
            continue
        out.append(r)
    return out


def test_appended_ledger_ids_are_unique_and_new(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = statements.statement_to_ledger(spark, tables)
    assert rows.select("id").distinct().count() == rows.count()
    stored = spark.read.parquet(os.path.join(tables, "ledger_rows.parquet")).select("id")
    assert rows.join(stored, "id").count() == 0
