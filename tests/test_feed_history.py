"""Expense history, balances between friends, references across systems and ledger selection, on
small made-up rows with written-out results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyspark.operators import feed, ledger

FEED = "id long, account_id long, date string, description string, cost string, details string, category string, deleted_at string, updated_at timestamp, users array<struct<user_id:long,first_name:string,paid:string,owed:string>>"
ACCOUNTS = "account_id long, my_user_id long, self_user_id long, partner_user_id long"


def version(id, day, description="Tea", cost="9.00", details=None, deleted=None, users=()):
    return (id, 1, "2025-05-01", description, cost, details, "Food", deleted, dt.datetime(2025, 5, day), list(users))


def test_expense_history(spark):
    user = [(11, "Milo", "9.00", "9.00")]
    rows = [version(1, 4, "Tea", "8.00", deleted="2025-05-04"), version(1, 1), version(1, 2), version(1, 3, "Tea", "8.00", "x"), version(1, 5, users=user), version(2, 1, deleted=" ")]
    got = feed.expense_history(spark.createDataFrame(rows + rows[:2], FEED)).orderBy("id", "valid_from").collect()
    assert [(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.deleted, r.change, r.changed_fields) for r in got] == [
        (1, 1, 2, False, "created", []),
        (1, 2, 3, False, "unchanged", []),
        (1, 3, 4, False, "edited", ["cost", "details"]),
        (1, 4, 5, True, "deleted", ["details"]),
        (1, 5, None, False, "restored", ["cost", "users"]),
        (2, 1, None, False, "created", []),
    ]


def test_friend_balances(spark):
    me, self_user, ann, bo = 11, 12, 21, 22
    rows = [
        version(1, 1, users=[(me, "M", "9.00", "3.00"), (ann, "A", "0", "3.00"), (bo, "B", "0", "1.50"), (bo, "B", "n/a", "1.50")]),
        version(2, 1, users=[(me, "M", "0.00", "0.01"), (ann, "A", "1.00", "1.00"), (bo, "B", "1.00", "1.99")]),  # half a cent to each
        version(3, 1, "Refund of tea", users=[(me, "M", "2.00", "0.00"), (ann, "A", "0.00", "2.00")]),
        version(4, 1, users=[(me, "M", "5.00", "0.00"), (self_user, "S", "0.00", "5.00"), (None, "?", "0.00", "1.00")]),
        version(5, 1, users=[(me, "M", "0.00", "4.00"), (ann, "A", "0.00", "4.00")]),  # nobody paid
    ]
    current = feed.current_expenses(spark.createDataFrame(rows, FEED))
    got = feed.friend_balances(current, spark.createDataFrame([(1, me, self_user, 13)], ACCOUNTS)).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, ann, D("1.00"), D("0.01"), D("0.99"), 3), (1, bo, D("3.00"), D("0.01"), D("2.99"), 2)]


def test_ledger_select(spark):
    day = dt.date(2025, 5, 1)
    rows = [(1, 1, day, "amex", 100, "'R1'", None), (2, 1, day, "feed", 200, None, dt.datetime(2025, 6, 1)), (3, 2, day, "feed", 300, "R1", None), (4, 1, dt.date(2024, 1, 1), "feed", None, "r1", None)]
    stored = spark.createDataFrame(rows, "id long, account_id long, date date, source string, feed_id long, cc_reference_id string, deleted_at timestamp")
    keys = spark.createDataFrame([(1, "reference", "R1 "), (1, "id", "1"), (1, "feed_id", "200"), (1, "feed_id", "300"), (1, "id", "9")], "account_id long, kind string, value string")
    ids = lambda **how: sorted(r.id for r in ledger.ledger_select(stored, **how).collect())
    assert ids(keys=keys) == [1, 2]
    assert ids(keys=keys, start_date=day) == [1]
    assert ids(source="feed", end_date=day, include_deleted=True) == [2, 3, 4]
    assert ids(source="feed", end_date=day) == [3, 4]
