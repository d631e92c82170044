"""Money parsing and exact half-up rounding on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 0)


def statement_amount_text(c: Column) -> Column:
    """Amount text with '$', commas and white space removed; '(x)' becomes '-x'."""
    s = F.regexp_replace(c, r"(?U)[\s$,]", "")
    return F.when(s.rlike(r"^\(.*\)$"), F.concat(F.lit("-"), F.regexp_extract(s, r"^\((.*)\)$", 1))).otherwise(s)


def parse_statement_amount(c: Column) -> Column:
    """Statement amount as decimal(18,2); null or blank is 0.00; unreadable text is null."""
    s = statement_amount_text(c)
    return F.when(c.isNull() | (s == ""), F.lit(0).cast(MONEY)).otherwise(s.try_cast(MONEY))


def parse_strict_decimal(c: Column) -> Column:
    """Feed cost: white space and '$' removed, read as decimal(18,2); other text is null."""
    return F.regexp_replace(c, r"(?U)[\s$]", "").try_cast(MONEY)


def parse_lenient_amount(c: Column) -> Column:
    """Feed share amount: like the cost, but null, blank or unreadable text counts 0."""
    return F.coalesce(parse_strict_decimal(c), F.lit(0).cast(MONEY))


def units(c: Column, scale: int = 2) -> Column:
    """A decimal value as a whole number of 10^-scale units (exact for values of that scale)."""
    return (c * F.lit(10 ** scale)).cast(_WIDE)


def div_round_half_up(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half away from zero; null when den is 0 or null.

    Both sides are whole numbers (decimal(38,0) or integers), so the result is exact,
    unlike rounding a binary double.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), None).otherwise(signed)


def round_cents(total: Column, count: Column) -> Column:
    """Mean total / count rounded half up to cents, as decimal(18,2)."""
    return (div_round_half_up(units(total), count) / F.lit(100)).cast(MONEY)


def pct_round(part: Column, whole: Column, zero_when_no_whole: bool = True) -> Column:
    """100 * part / whole rounded half up to two decimals, as decimal(24,2).

    Gives 0 (or null when ``zero_when_no_whole`` is False) when ``whole`` is 0.
    """
    hundredths = div_round_half_up(units(part) * 10000, units(whole))
    pct = (hundredths / F.lit(100)).cast(DecimalType(24, 2))
    if zero_when_no_whole:
        return F.coalesce(pct, F.lit(0).cast(DecimalType(24, 2)))
    return pct
