"""Date parsing for statement text and feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws

# Statement date layouts, tried in this order; month always comes first.
_MDY4 = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_MDY2 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
_MD = r"^(\d{1,2})/(\d{1,2})$"


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))


def parse_statement_date(c: Column, default_year: int) -> Column:
    """Statement date text to a date.

    Accepts MM/DD/YYYY, M/D/YYYY, YYYY-MM-DD and MM/DD/YY (as 20YY); MM/DD takes
    ``default_year``. Impossible dates and any other text give null.
    """
    s = strip_ws(c)

    def g(p, i):
        return F.regexp_extract(s, p, i)

    iso = (
        F.when(s.rlike(_MDY4), _iso(g(_MDY4, 3), g(_MDY4, 1), g(_MDY4, 2)))
        .when(s.rlike(_ISO), _iso(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3)))
        .when(s.rlike(_MDY2), _iso(F.concat(F.lit("20"), g(_MDY2, 3)), g(_MDY2, 1), g(_MDY2, 2)))
        .when(s.rlike(_MD), _iso(F.lit(str(int(default_year))), g(_MD, 1), g(_MD, 2)))
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_feed_date(c: Column) -> Column:
    """Feed date: the text before 'T' read as YYYY-MM-DD, with no time-zone shift."""
    head = F.substring_index(c, "T", 1)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
