"""Statement files imported as they land: the same result as one import of all files, each file once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tallyspark.streaming.statements import import_history, known_identities, statement_file_stream


def land(files, folder) -> None:
    """Write files of the table under their own paths, arriving at their ``file_ts``."""
    for f in files:
        path = os.path.join(folder, f["source_file"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as out:
            out.write(f["content"])
        os.utime(path, (f["file_ts"].timestamp(),) * 2)


def test_known_identities_are_shuffled_once(spark):
    ledger = spark.createDataFrame([(1, "A1", None), (1, "A1", False), (1, "B2", True), (1, None, False)], "account_id long, cc_reference_id string, is_refund boolean")
    feed = [(1, 1, "A1", "5.00"), (2, 1, "C3", "5.00"), (3, 1, "C3", "6.00"), (4, 2, "A1", "5.00")]
    expense = "id long, account_id long, details string, cost string, description string, date string, deleted_at string, updated_at timestamp, category string, users string"
    when = dt.datetime(2025, 1, 2)
    expenses = spark.createDataFrame([(*x, "Shop", "2025-01-02T00:00:00Z", None, when, None, None) for x in feed], expense)
    known = known_identities(ledger, expenses)
    found = {tuple(r["identity"]): r["known"] for r in known.collect()}
    assert found == {(1, "A1", False): "db_exists", (1, "B2", True): "db_exists", (1, "C3", False): "remote_exists", (2, "A1", False): "remote_exists"}
    plan = known._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # One for the latest version of each expense, one for all identities.
    assert plan.count("Exchange hashpartitioning") == 2
