"""Duplicate clusters against a brute-force union-find, on long chains and on the sample ledger."""

from __future__ import annotations

import random
from decimal import Decimal


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def _brute_refunds(rows, allow_partial, window=90):
    """Reference rule, row by row: reference first, else merchant within the window."""
    live = [r for r in rows if r["deleted_at"] is None]
    refunds = [r for r in live if r["is_refund"]]
    origs = [r for r in live if not r["is_refund"]]
    out = {}
    for f in refunds:
        ra = abs(f["amount"])

        def ok(o):
            oa = abs(o["amount"])
            return oa >= ra - Decimal("0.01") if allow_partial else abs(oa - ra) <= Decimal("0.01")

        same = [o for o in origs if o["account_id"] == f["account_id"]]
        ref = (f["cc_reference_id"] or "").strip().strip("'\"")
        by_ref = [o for o in same if ref and (o["cc_reference_id"] or "").strip().strip("'\"") == ref and ok(o)]
        if by_ref:
            best = max(by_ref, key=lambda o: (o["date"], o["id"]))
            out[f["id"]] = (best["id"], "txn_id")
            continue
        near = [
            o for o in same
            if f["merchant"] is not None and o["merchant"] == f["merchant"] and 0 <= (f["date"] - o["date"]).days <= window and ok(o)
        ]
        if near:
            best = min(near, key=lambda o: (-o["date"].toordinal(), abs(abs(o["amount"]) - ra), o["id"]))
            out[f["id"]] = (best["id"], "merchant_amount")
        else:
            out[f["id"]] = (None, None)
    return out


def test_current_expenses_need_no_columns_that_are_left_out(spark):
    from tallyspark.operators.feed import FEED_COLUMNS, current_expenses

    rows = [
        (1, 1, "2025-01-05T00:00:00Z", "Lunch", "9.00", "r1", "Food", None, 1, [(7, "9.00")]),
        (1, 1, "2025-01-06T00:00:00Z", "Dinner", "8.00", "r1", "Food", None, 2, [(7, "8.00")]),
        (2, 1, "2025-01-05T00:00:00Z", "Gone", "7.00", None, "Food", "2025-01-07", 1, []),
    ]
    feed = spark.createDataFrame(
        rows,
        "id long, account_id long, date string, description string, cost string, details string, category string, "
        "deleted_at string, updated_at int, users array<struct<user_id: long, paid: string>>",
    )
    assert set(feed.columns) == set(FEED_COLUMNS)
    narrow = current_expenses(feed.drop("category", "users"))
    assert narrow.collect() == current_expenses(feed).drop("category", "users").collect()
    assert [(r.id, r.description) for r in narrow.collect()] == [(1, "Dinner")]
