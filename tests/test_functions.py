"""Column functions on hand-built rows, with the expected values written out."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions import (
    clean_merchant,
    decode_names,
    decode_owed,
    decode_paid,
    encode_notes,
    fingerprint,
    merchant_slug,
    parse_feed_date,
    parse_statement_amount,
    parse_statement_date,
    python_title,
    strip_ws,
)
from tallyspark.operators.statements import strict_reference


def _one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_merchant_takes_each_step_in_order(spark):
    cases = {
        "SP \tOAKROOT BOOKS": "Oakroot Books",
        "gglpay lanternfish": "Lanternfish",
        "PAYPAL*velvet-owl": "Velvet-Owl",
        "Sq  * 12th st. diner": "12Th St. Diner",
        "tall pines \t motel": "Tall Pines",
        "marble arch toys 212-555-0188": "Marble Arch Toys",
        "marble arch toys (212) 555-0188 NY": "Marble Arch Toys (212) 555-0188",  # the phone is not last
        "one\u00a0two ca": "One Two Ca",
        "SQ * SP one OK": "Sp One",
        "": "",
        None: None,
    }
    assert _one_col(spark, list(cases), clean_merchant) == list(cases.values())


def test_python_title_capitalises_after_any_non_letter(spark):
    assert _one_col(spark, ["o'neil mc-donald 3rd", "ÉCOLE élan"], python_title) == ["O'Neil Mc-Donald 3Rd", "École Élan"]


def test_strip_ws_removes_unicode_space(spark):
    assert _one_col(spark, ["  x y \t", None], strip_ws) == ["x y", None]


def test_statement_amounts(spark):
    raw = ["$1,234.50", "(12.00)", " 7 ", "3.5", None, "", "abc", "-$4.25"]
    got = _one_col(spark, raw, parse_statement_amount)
    assert got == [Decimal("1234.50"), Decimal("-12.00"), Decimal("7.00"), Decimal("3.50"), Decimal("0.00"), Decimal("0.00"), None, Decimal("-4.25")]


def test_statement_dates(spark):
    raw = ["01/15/2025", "1/5/2025", "2025-03-04", "12/31/24", "02/29", " 07/04/2025 ", "02/30/2025", "garbage", None]
    got = _one_col(spark, raw, lambda c: parse_statement_date(c, 2024))
    assert got == [
        dt.date(2025, 1, 15), dt.date(2025, 1, 5), dt.date(2025, 3, 4), dt.date(2024, 12, 31), dt.date(2024, 2, 29),
        dt.date(2025, 7, 4), None, None, None,
    ]


def test_feed_dates_cut_at_t_without_zone_shift(spark):
    raw = ["2025-03-01T23:30:00Z", "2025-03-02", "03/02/2025", None]
    assert _one_col(spark, raw, parse_feed_date) == [dt.date(2025, 3, 1), dt.date(2025, 3, 2), None, None]


def test_strict_reference(spark):
    raw = ["REF: ABC-123-4567", "  txn:ID:99887766 ", "n/a", "1234567", "'320250115000123456789'", None]
    got = _one_col(spark, raw, strict_reference)
    assert got == ["ABC1234567", "99887766", None, None, "320250115000123456789", None]


def test_notes_round_trip(spark):
    df = spark.createDataFrame(
        [(Decimal("12.50"), Decimal("0.00"), "Al, Bo", False), (Decimal("20.00"), Decimal("0.00"), "", True), (Decimal("0.00"), Decimal("1234.56"), None, False)],
        "paid decimal(18,2), owed decimal(18,2), names string, refund boolean",
    )
    notes = df.select(encode_notes(F.col("paid"), F.col("owed"), F.col("names"), F.col("refund")).alias("n"))
    got = [r.n for r in notes.collect()]
    assert got == [
        "Imported from feed | Paid: $12.50 | With: Al, Bo",
        "Imported from feed | Owe: $20.00",
        "Imported from feed | Owe: $1234.56",
    ]
    back = notes.select(decode_paid(F.col("n")), decode_owed(F.col("n")), decode_names(F.col("n"))).collect()
    assert [tuple(r) for r in back] == [
        (Decimal("12.50"), Decimal("0.00"), "Al, Bo"),
        (Decimal("0.00"), Decimal("20.00"), ""),
        (Decimal("0.00"), Decimal("1234.56"), ""),
    ]


def test_decode_accepts_minus_and_commas(spark):
    got = _one_col(spark, ["Paid: -$1,000.25 | Owe: $-2.00", "paid: $5.00"], decode_paid)
    assert got == [Decimal("-1000.25"), Decimal("0.00")]


def test_fingerprint_matches_python_sha256(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 3), Decimal("12.5"), "  Cafe  ")], "d date, a decimal(18,2), t string")
    got = df.select(fingerprint(F.col("d"), F.col("a"), F.col("t"))).first()[0]
    assert got == hashlib.sha256(b"2025-02-03|12.50|Cafe").hexdigest()


def test_slug_drops_company_words(spark):
    assert _one_col(spark, ["The Restaurant ABC, Inc.", "Co-Op Market LLC"], merchant_slug) == ["restaurant-abc", "op-market"]
