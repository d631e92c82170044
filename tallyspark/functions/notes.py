"""Encoding and decoding of the share notes kept on ledger rows.

Notes look like ``Imported from feed | Paid: $12.50 | Owe: $6.25 | With: Ana, Ben``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY
from tallyspark.functions.text import strip_ws

NOTES_BANNER = "Imported from feed"


def _decode_amount(notes: Column, label: str) -> Column:
    pat = label + r": (-?)\$(-?)([0-9][0-9,]*(?:\.[0-9]+)?)"
    num = F.regexp_replace(F.regexp_extract(notes, pat, 3), ",", "").try_cast(MONEY)
    neg = (F.regexp_extract(notes, pat, 1) == "-") | (F.regexp_extract(notes, pat, 2) == "-")
    val = F.when(neg, -num).otherwise(num)
    return F.coalesce(val, F.lit(0).cast(MONEY))


def decode_paid(notes: Column) -> Column:
    """Amount after 'Paid: $' (a minus before or after '$' and thousands commas allowed), else 0."""
    return _decode_amount(notes, "Paid")


def decode_owed(notes: Column) -> Column:
    """Amount after 'Owe: $', else 0."""
    return _decode_amount(notes, "Owe")


def decode_names(notes: Column) -> Column:
    """Participant names after 'With: ' up to the next ' |' or the end, trimmed; else ''."""
    raw = F.regexp_extract(notes, r"With: (.*?)(?: \||$)", 1)
    return F.coalesce(strip_ws(raw), F.lit(""))


def encode_notes(paid: Column, owed: Column, names: Column, is_refund: Column) -> Column:
    """Pipe-joined notes; zero amounts and empty names are left out.

    A refund with a non-zero paid share and nothing owed is written as what is owed back.
    """
    refund_credit = F.coalesce(is_refund, F.lit(False)) & (paid != 0) & (owed == 0)
    paid_part = F.when(~refund_credit & (paid != 0), F.concat(F.lit("Paid: $"), paid.cast(MONEY).cast("string")))
    owed_part = (
        F.when(refund_credit, F.concat(F.lit("Owe: $"), F.abs(paid).cast(MONEY).cast("string")))
        .when(owed != 0, F.concat(F.lit("Owe: $"), owed.cast(MONEY).cast("string")))
    )
    names_part = F.when(F.coalesce(names, F.lit("")) != "", F.concat(F.lit("With: "), names))
    return F.concat_ws(" | ", F.lit(NOTES_BANNER), paid_part, owed_part, names_part)
