"""Readable descriptions of raw statement texts, as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import clean_merchant


def readable_description(raw: Column) -> Column:
    """The name in ``raw``: the first words in a row that are neither numbers nor payment services.

    A store, phone or card number has more digits than letters; what follows it is a place. A word
    that ends with ``*`` names the service that took the payment. A text without any name stays as it
    is, and null stays null.
    """
    words = F.split(clean_merchant(raw), " ")
    number = lambda w: F.regexp_count(w, F.lit(r"\p{N}")) >= F.regexp_count(w, F.lit(r"\p{L}"))
    parts = F.split(F.array_join(F.transform(words, lambda w: F.when(number(w) | w.endswith("*"), "\n").otherwise(w)), " "), "\n")
    name = F.get(F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != ""), 0)
    return F.coalesce(name, raw)
