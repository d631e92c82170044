"""Rows that once went wrong, with written-out results. All merchants and numbers are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions import pct_round
from tallyspark.functions.text import clean_merchant
from tallyspark.operators import categorize as C
from tallyspark.operators import ledger as L
from tallyspark.operators import statements as S
from tallyspark.sources.tables import Tables


def _column(df):
    return [r[0] for r in df.collect()]


def test_trailing_phone_numbers_go(spark):
    raw = ["ACME 555-010-0199", "ACME (555)010-0199", "ACME (555) 010-0199", "ACME *AUTO 555-010-0199 DC", "PLOT 1555-010-0199"]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    assert _column(df.select(clean_merchant(F.col("v")))) == ["Acme", "Acme", "Acme", "Acme *Auto 555-010-0199", "Plot 1555-010-0199"]


def test_a_file_without_a_folder_has_no_bank(spark):
    df = spark.createDataFrame([("loose.csv",), ("landing/acct-1/Amex/a.csv",)], "f string")
    assert _column(df.select(S.bank_of(F.col("f")))) == [None, "amex"]


def test_patterns_that_java_rejects_are_skipped(spark):
    rows = [(1, "(?P<n>cafe)", 1, "A", 2, "B"), (2, "(", 1, "A", 2, "B"), (3, None, 1, "A", 2, "B"), (4, "cafe", 3, "Food", 4, "Cafe")]
    rules = spark.createDataFrame(rows, "priority int, pattern string, category_id int, category_name string, subcategory_id int, subcategory_name string")
    lines = spark.createDataFrame([("Corner CAFE", None)], "description string, merchant string")
    hit = lines.select(C.rule_hit(rules, F.col("description"), F.col("merchant")).alias("h")).first()["h"]
    assert (hit["subcategory_name"], hit["matched_pattern"]) == ("Cafe", "cafe")


def test_huge_percentages_do_not_stop_a_report(spark):
    df = spark.createDataFrame([("900000000.00", "0.01"), ("1.00", "4.00")], "a string, b string").selectExpr("cast(a as decimal(18,2)) a", "cast(b as decimal(18,2)) b")
    assert [None if v is None else float(v) for v in _column(df.select(pct_round(F.col("a"), F.col("b")).try_cast("decimal(9,2)")))] == [None, 25.0]


def test_keywords_longest_then_smallest_without_a_limit(spark):
    kept = spark.createDataFrame(
        [("f", 1, "amex", "THE BLUE DOOR CAFE"), ("f", 2, "amex", "blue"), ("f", 3, "bofa", "Blue Door"), ("f", 4, "amex", None), ("f", 5, "amex", "xy ab")],
        "source_file string, row_no long, bank string, description string",
    )
    few = spark.createDataFrame([(b, w, i) for b in ("amex", "bofa") for i, w in enumerate(["blue door", "door cafe", "blue", "", "ab", "xy"])], "bank string, keyword string, category_id int")
    many = spark.range(60_000).selectExpr("'amex' bank", "concat('merchant number ', id) keyword", "0 category_id")
    keywords = few.unionByName(many).withColumn("subcategory_id", F.lit(0))
    got = {r["row_no"]: r["keyword"] for r in C.categorize_by_keyword(kept, keywords).collect()}
    assert got == {1: "blue door", 2: "blue", 3: "blue door", 5: "ab"}


def test_descriptions_are_the_names_in_the_texts(spark):
    want = {
        "GALGAL CAFE  #1013 SAN QUOVEN CA": ("Galgal Cafe", "cleaned"),
        "TST* RED FOX WINE SHOP 1085 ZELTOR": ("Red Fox Wine Shop", "cleaned"),
        "0815 TIN SPOON 4711": ("Tin Spoon", "cleaned"),
        "7-NINES": ("Seven Nines", "lookup"),
        "4711 0815": ("4711 0815", "cleaned"),
        None: (None, "cleaned"),
    }
    lines = spark.createDataFrame([("landing/a/amex/f.csv", s, None) for s in want], "source_file string, description string, payee string")
    lookup = spark.createDataFrame([("7-nines", "Seven Nines")], "merchant_key string, canonical_name string")
    assert {r["raw_description"]: (r["description"], r["source"]) for r in S.clean_descriptions(lines, lookup).collect()} == want


def test_append_with_most_rows_unlinked(spark, small_dir):
    ledger = Tables(spark, small_dir).ledger_rows
    unlinked = ledger.where("feed_id IS NULL").limit(20)
    linked = ledger.where("feed_id IS NOT NULL").limit(2)
    out = L.ledger_append(ledger, unlinked.unionByName(linked))
    assert out.count() == 22
    assert out.where("feed_id IS NULL AND outcome = 'rejected_duplicate'").count() == 0
    assert out.where("feed_id IS NOT NULL AND outcome = 'appended'").count() == 0
