"""Ledger patch, append and schema evolution on small hand-built ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyspark.operators import ledger as L

SCHEMA = (
    "id bigint, date date, merchant string, description string, amount decimal(18,2), source string, category string, "
    "subcategory string, feed_id bigint, is_shared boolean, is_refund boolean, written boolean, currency string, "
    "deleted_at timestamp, imported_at timestamp, updated_at timestamp"
)
T0 = dt.datetime(2025, 1, 1)
RUN = dt.datetime(2026, 7, 1)


def _ledger(spark):
    rows = [
        (1, dt.date(2025, 3, 1), "Cafe", "Cafe", D("10.00"), "amex", "Food and drink", "Dining out", None, False, False, False, "USD", None, T0, T0),
        (2, dt.date(2025, 3, 2), "Taxi", "Taxi", D("20.00"), "feed", "Transportation", "Taxi", 500, True, False, True, "USD", None, T0, T0),
        (3, dt.date(2025, 3, 3), "Shop", "Shop", D("30.00"), "bofa", None, None, None, False, False, False, "USD", None, T0, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


PATCH_SCHEMA = "id bigint, patch_seq int, amount decimal(18,2), description string, date date, category string, subcategory string, feed_id bigint, deleted boolean"


def test_patch_applies_in_order_and_ignores_unknown_ids(spark):
    patches = spark.createDataFrame(
        [
            (1, 1, D("11.00"), "first", None, None, None, None, None),
            (1, 2, D("12.00"), None, None, None, None, 777, None),
            (3, 1, None, None, None, None, None, None, True),
            (99, 1, D("1.00"), "absent", None, None, None, None, None),
        ],
        PATCH_SCHEMA,
    )
    out = {r.id: r for r in L.ledger_patch(_ledger(spark), patches, RUN).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].amount, out[1].description, out[1].feed_id, out[1].is_shared, out[1].updated_at) == (D("12.00"), "first", 777, True, RUN)
    assert out[2].updated_at == T0 and out[2].amount == D("20.00")
    assert out[3].deleted_at == RUN and out[3].amount == D("30.00")


def test_append_outcomes_and_defaults(spark):
    ledger = _ledger(spark)
    batch = spark.createDataFrame(
        [
            (10, dt.date(2025, 4, 1), "New", "New", D("5.00"), "amex", None, None, None, None, None, None, None, None, T0, None),
            (11, None, "NoDate", "NoDate", D("5.00"), "amex", None, None, None, None, None, None, None, None, None, None),
            (12, dt.date(2025, 4, 1), "Dup", "Dup", D("5.00"), "feed", None, None, 500, None, None, None, None, None, T0, None),
            (13, dt.date(2025, 4, 1), "A", "A", D("5.00"), "feed", None, None, 600, None, None, None, None, None, T0, None),
            (14, dt.date(2025, 4, 1), "B", "B", D("5.00"), "feed", None, None, 600, None, None, None, None, None, T0, None),
        ],
        SCHEMA,
    )
    out = L.ledger_append(ledger, batch)
    got = {r.id: (r.outcome, r.reason) for r in out.collect()}
    assert got == {
        10: ("appended", None),
        11: ("rejected_missing", "missing date"),
        12: ("rejected_duplicate", "duplicate feed_id"),
        13: ("appended", None),
        14: ("rejected_duplicate", "duplicate feed_id"),
    }
    added = L.with_append_defaults(out.where("outcome = 'appended'")).where("id = 10").first()
    assert (added.is_refund, added.is_shared, added.written, added.currency) == (False, False, False, "USD")


def test_schema_evolve_is_idempotent(spark):
    old = _ledger(spark)
    once = L.ledger_schema_evolve(old)
    twice = L.ledger_schema_evolve(once)
    assert once.columns == twice.columns
    assert once.exceptAll(twice).count() == 0
    r = once.where("id = 1").first()
    assert (r.reconciliation_status, r.is_partial_refund, r.refund_percentage) == ("pending", False, None)
    assert old.columns == once.columns[: len(old.columns)]
