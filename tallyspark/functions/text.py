"""Text clean-up expressions: trimming, quoting, merchant names and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip() and str.split() see it.
# Unicode white space (Java's \p{IsWhite_Space}): ASCII controls, NEL, no-break spaces,
# the typographic spaces U+2000..U+200A, line and paragraph separators and U+3000.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces).

    A character-set trim, so no regular expression runs per row.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_quotes(c: Column) -> Column:
    """Remove leading and trailing single and double quotes."""
    return F.regexp_replace(c, r"^['\"]+|['\"]+$", "")


def norm_ref(c: Column) -> Column:
    """Statement / feed reference as compared across systems: trimmed, then quotes stripped."""
    return strip_quotes(strip_ws(c))


def norm_key(c: Column) -> Column:
    """Lookup key: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def python_title(c: Column) -> Column:
    """Title-case like Python's ``str.title``: a letter after a non-letter is upper-cased.

    Spark's ``initcap`` only capitalises after spaces, so ``JOE'S 7-ELEVEN`` would become
    ``Joe's 7-eleven``; here it becomes ``Joe'S 7-Eleven``. The text is cut into alternating
    runs of letters and non-letters, and every letter run is capitalised.
    """
    runs = F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(c.isNull(), None).otherwise(F.array_join(capped, ""))


def contains_any(c: Column, words) -> Column:
    """True when the lower-cased text contains any of ``words`` as a substring; null text is False."""
    low = F.lower(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w.lower())
    return F.coalesce(cond, F.lit(False))


# Prefixes that payment apps put before the merchant, removed in this order, ignoring case.
MERCHANT_PREFIXES = [r"SP\s+", r"GglPay\s+", r"PayPal\s*\*\s*", r"SQ\s*\*\s*"]


def clean_merchant(c: Column) -> Column:
    """Clean merchant name from a raw statement description (null stays null).

    Steps: drop payment-app prefixes, keep the text before the first run of two or more
    white-space characters, drop a trailing phone number and then a trailing two-capital
    state code, and title-case each word.
    """
    s = strip_ws(c)
    # One anchored pattern strips the prefixes in their order.
    s = F.regexp_replace(s, "(?iU)^" + "".join(f"(?:{p})?" for p in MERCHANT_PREFIXES), "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"(?sU)\s{2,}.*$", "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"(?U)\s*(?:\(\d{3}\)|\b\d{3}[- ])\s?\d{3}-\d{4}$", "")
    s = F.regexp_replace(s, r"(?U)\s+[A-Z]{2}$", "")
    s = F.regexp_replace(strip_ws(s), r"(?U)\s+", " ")
    return python_title(s)


# Company words dropped from merchant slugs.
SLUG_STOP_WORDS = ["inc", "llc", "ltd", "co", "corp", "company", "the"]


def merchant_slug(clean_name: Column) -> Column:
    """URL-style slug of a clean merchant name, without company words."""
    s = F.lower(clean_name)
    s = F.regexp_replace(s, r"\b(" + "|".join(SLUG_STOP_WORDS) + r")\b", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"-{2,}", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")
