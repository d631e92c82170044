"""Row flags: refund words, settlement and payment filters, export fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY
from tallyspark.functions.text import contains_any, strip_ws

# Words that mark a ledger row or feed expense as a refund (substring match, any case).
REFUND_WORDS = ("refund", "credit", "return")

# Words that mark a payment or settlement row for the broad filter.
BROAD_PAYMENT_WORDS = ("payment", "autopay", "thank you", "settle")


def refund_text(c: Column, words=REFUND_WORDS) -> Column:
    """True when the text contains a refund word ignoring case; null text is False."""
    return contains_any(c, words)


def _d(description: Column) -> Column:
    return F.lower(strip_ws(description))


def _is_general(category: Column, subcategory: Column) -> Column:
    return F.coalesce((category == "General") | (subcategory == "General"), F.lit(False))


def export_drop(description: Column, category: Column, subcategory: Column) -> Column:
    """Export filter: 'settle all balances', or the word payment in category General."""
    d = _d(description)
    cond = (d == "settle all balances") | (d.rlike(r"\bpayment\b") & _is_general(category, subcategory))
    return F.coalesce(cond, F.lit(False))


def analysis_drop(description: Column, category: Column, subcategory: Column) -> Column:
    """Report filter: the description is exactly 'payment' in category General."""
    return F.coalesce((_d(description) == "payment") & _is_general(category, subcategory), F.lit(False))


def broad_drop(description: Column) -> Column:
    """Broad filter: any payment, autopay, thank-you or settle wording."""
    return contains_any(_d(description), BROAD_PAYMENT_WORDS)


def fingerprint(date: Column, amount: Column, description: Column) -> Column:
    """Lower-hex SHA-256 of 'YYYY-MM-DD|amount with 2 decimals|trimmed description'."""
    d = F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("unknown_date"))
    a = F.coalesce(amount.cast(MONEY).cast("string"), F.lit(""))
    t = F.coalesce(strip_ws(description), F.lit(""))
    return F.sha2(F.concat_ws("|", d, a, t), 256)
