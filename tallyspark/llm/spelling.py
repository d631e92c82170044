"""Spelling variants: rare words traced to the frequent word that they differ from by one character.

The words form two tries, one of their beginnings and one, read backwards, of their endings. Every trie
node gets a number, so a place in a word is a pair of numbers: the node of what comes before and the node
of what comes after. A word has one pair for each character that is skipped, and one for each gap between
characters. Two words differ in one replaced character exactly if they share a skipping pair, and one has
one character more exactly if a skipping pair of it is a gap pair of the other. Joining equal pairs thus
finds all neighbours without comparing words.

The words of one pair differ in a single character, so there are at most as many as the alphabet has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import settled

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HELD = 1 << 18  # different words that a task counts before it passes them on


def runs_of(text: str | None) -> list[str]:
    """The runs of letters, with A-Z lower-cased."""
    return RUN.findall((text or "").translate(LOWER)) if text else []


def word_counts(docs: DataFrame, least: int = 5, least_length: int = 6) -> DataFrame:
    """``word``, ``n``: the words of ``text`` with at least ``least_length`` characters and ``least`` occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            long = {w: n for w, n in counted.items() if len(w) >= least_length}
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counted.update(runs_of(text.as_py()))
                if len(counted) >= HELD:
                    yield sent()
                    counted.clear()
        yield sent()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def trie_nodes(words: DataFrame, part: Column, name: str) -> DataFrame:
    """``word`` and, as ``name``, the number of the trie node that ``part`` (a beginning or ending, by its
    length ``i``) of the word leads to, for each length in order."""
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("i")).withColumn("part", part)
    nodes = settled(places.select("part").distinct().withColumn("node", F.monotonically_increasing_id()))
    numbered = places.join(nodes, "part").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("i", "node"))).alias("_nodes"))
    return numbered.select("word", F.col("_nodes.node").alias(name))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words that differ by one character) and ``near``, the most frequent of them."""
    before = trie_nodes(words, F.expr("left(word, i)"), "before")
    after = trie_nodes(words, F.expr("right(word, i)"), "after")
    size, at = F.char_length("word"), lambda nodes, i: F.get(nodes, i)
    # Skipping any character of a run of equal ones gives the same word; the first stands for all.
    skips = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.struct(
            at(F.col("before"), i).alias("p"),
            at(F.col("after"), size - i - 1).alias("s"),
            F.lit(False).alias("gap"),
            ((i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))).alias("first"),
        ),
    )
    gaps = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(at(F.col("before"), i).alias("p"), at(F.col("after"), size - i).alias("s"), F.lit(True).alias("gap"), F.lit(True).alias("first")))
    pairs = words.join(before, "word").join(after, "word").select("word", "n", F.inline(F.concat(skips, gaps)))
    shared = pairs.groupBy("p", "s").agg(F.collect_list(F.struct("word", "n", "gap", "first")).alias("own")).where(F.size("own") > 1)
    near = lambda x: F.filter("own", lambda y: (y.word != x.word) & ((x.gap == y.gap) | (x.first & y.first)))
    found = shared.select(F.explode(F.transform("own", lambda x: F.struct(x.word.alias("word"), near(x).alias("near")))).alias("x")).select("x.*")
    best = F.array_min(F.transform("near", lambda y: F.struct((-y.n).alias("order"), y.word.alias("word"))))
    most = found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("near"))
    return words.join(most, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.struct(F.col("near.word").alias("word"), (-F.col("near.order")).alias("n")).alias("near"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for each row of ``words`` (``word``, ``n``).

    ``form`` is the most frequent word that differs from ``word`` by one inserted, deleted or replaced
    character (ties: the smallest), if it is at least ``times`` (2 or more) as frequent; else null. ``root``
    is where forms lead in the end, ``word`` itself without any. ``n_near`` counts the words at that distance.
    Rows with a null or empty word or without a count take no part; the counts of repeated words are added up.
    """
    words = settled(words.where("word <> '' AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    formed = F.col("near.n") >= times * F.col("n")
    out = settled(neighbours(words).select("word", F.when(formed, F.col("near.word")).alias("form"), "n", "n_near", F.when(formed, F.col("near.n")).alias("form_n")))
    # Each form is so many times as frequent as its word, which bounds the steps to the root; every join doubles them.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = out.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 2), times)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = settled(roots.join(ahead, "root").select("word", F.col("_next").alias("root")))
    return out.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
