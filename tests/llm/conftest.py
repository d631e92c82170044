"""Small made-up documents with odd rows: nulls, empty and repeated texts, a clashing column."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(words, k=n)).capitalize() + "."
    shared, base = prose(30), prose(120)
    texts = ["\n".join([prose(40), shared if i % 3 == 0 else prose(20), prose(30)]) for i in range(40)]
    texts += [base, base, base.upper(), base + " more words", base.replace(" ", "\t", 40), " ".join(base.split()[:60]), "one two", "one  TWO", "", None, " \n\x0b ", "é " * 200, "Word. " * 3000]
    made = [(i * 3, t, "xx", ("b", "a", None)[i % 3], "clash") for i, t in enumerate(texts)]
    return made + [made[5], made[5]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
