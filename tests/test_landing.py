"""Statement files written as CSV in both bank layouts read back into exactly the lines they
were written from (positions, arrival times, multi-line quoted fields included)."""

from __future__ import annotations

import csv
import os
import tempfile

import datetime as dt
import json

import pandas as pd
import pytest
from tallyspark.sources.tables import Tables

LAYOUTS = {
    "amex": ["Date", "Description", "Extended Details", "Category", "Amount"],
    "bofa": ["Posted Date", "Reference Number", "Payee", "Address", "Amount"],
}
OTHER = ["Posted Date", "Description", "Extended Details", "Category", "Amount", "Reference Number", "Payee", "Address"]
FIELD = {
    "Date": "posted_date", "Posted Date": "posted_date", "Description": "description", "Extended Details": "extended_details",
    "Category": "category", "Amount": "amount", "Reference Number": "reference_number", "Payee": "payee", "Address": "address",
}
TEXT = ["posted_date", "description", "extended_details", "category", "amount", "reference_number", "payee", "address"]


def _write_files(lines, root: str) -> None:
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r.source_file, []).append(r)
    for source_file, rows in files.items():
        bank = source_file.split("/")[2].lower()
        header = LAYOUTS.get(bank, OTHER)
        by_pos = {r.row_no: r for r in rows}
        path = os.path.join(root, *source_file.split("/")[1:])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            for pos in range(max(by_pos) + 1):
                r = by_pos.get(pos)
                # Positions missing from the table are written as filler lines (made up for the test).
                w.writerow(["" if r is None else (r[FIELD[h]] or "") for h in header])
        ts = rows[0].file_ts.timestamp()
        os.utime(path, (ts, ts))


def test_taxonomy_matrix_lists_leaves_under_parents(spark, small_dir):
    from tallyspark.operators.categorize import taxonomy_matrix

    tree = Tables(spark, small_dir).category_tree
    m = taxonomy_matrix(tree)
    rows = m.collect()
    parents = sorted({r.category_name for r in tree.collect()})
    assert m.columns == ["position", *parents]
    for p in parents:
        leaves = [r.subcategory_name for r in tree.where(tree.category_name == p).orderBy("subcategory_id").collect()]
        assert [r[p] for r in rows] == leaves + [""] * (len(rows) - len(leaves))
