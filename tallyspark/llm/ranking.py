"""Ranked lexical search: the documents that match each item's terms best, through a length-stratified index.

A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased. A document's score
sums, over the item's terms, the term's weight times an impact that grows with its occurrences ``tf`` and
falls with the document's length, rounded to a normaliser ``m``. All scores are whole numbers.

Documents with equal ``m`` form a stratum, where the impact depends on ``tf`` alone and is computed once
for each. A stratum's postings are kept by term, and its highest impact for each term bounds the score of
all its documents. An item visits the strata of a task in the order of their bounds and stops as soon as
the next bound is below its k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import settled, table, texts

#: UTF-8 bytes to lower-case terms and spaces; bytes of characters beyond ASCII stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Ranking:
    """``top``: documents for each item. ``length_percent``: how far a document's length counts. ``item_bytes``:
    text of the items that are searched in one pass over the documents. ``docs_each``: documents that a task ranks."""

    top: int = 10
    length_percent: int = 90
    item_bytes: int = 16 << 20
    docs_each: int = 32_768


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def asked_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms, repeats counted) and the numbers and occurrences of those in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in texts(batch.column("text")):
                words = terms_of(text)
                own = Counter(words)
                held = own.keys() & numbers.keys()
                sizes.append(len(words))
                found.append([numbers[t] for t in held])
                times.append([own[t] for t in held])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *[pa.array(x, pa.list_(pa.int32())) for x in (found, times)]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    return named.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


class Strata:
    """The index of one task's documents: postings by term, stratum and document."""

    def __init__(self, rows: pa.Table, weights: np.ndarray):
        self.ids = np.asarray(rows["doc_id"])
        normalisers, stratum = np.unique(np.asarray(rows["m"]), return_inverse=True)
        sizes = np.asarray(pc.list_value_length(rows["terms"]))
        terms, tf = (np.asarray(rows[x].combine_chunks().flatten()).astype(np.int64) for x in ("terms", "times"))
        doc = np.repeat(np.arange(len(self.ids)), sizes)
        order = np.lexsort((stratum[doc], terms))
        terms, tf, self.doc = terms[order], tf[order], doc[order]
        own = stratum[self.doc]
        # One impact for each tf of a stratum.
        kinds, which = np.unique(np.stack([own, tf]), axis=1, return_inverse=True)
        impacts = 1_000_000_000 * kinds[1] // (1000 * kinds[1] + 8 * normalisers[kinds[0]])
        self.score = weights[terms] * impacts[which.ravel()]
        # A list is the postings of one term in one stratum.
        new = np.append(True, (terms[1:] != terms[:-1]) | (own[1:] != own[:-1])) if len(terms) else np.zeros(0, bool)
        self.start = np.flatnonzero(new)
        self.end = np.append(self.start[1:], len(terms))
        self.stratum, self.n_strata = own[self.start], len(normalisers)
        self.best = np.maximum.reduceat(self.score, self.start) if len(terms) else self.score
        self.of_term = np.searchsorted(terms[self.start], np.arange(len(weights) + 1))

    def top(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents for an item, those above 0."""
        lists = np.concatenate([np.arange(self.of_term[t], self.of_term[t + 1]) for t in terms] or [np.zeros(0, int)])
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.stratum[lists], self.best[lists])
        visits = np.argsort(-bounds, kind="stable")
        ids, scores, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
        while done < len(visits) and bounds[visits[done]] > 0 and (len(ids) < k or bounds[visits[done]] >= scores[-1]):
            chosen = np.zeros(self.n_strata, bool)
            chosen[visits[done : done + step]] = True
            own = lists[chosen[self.stratum[lists]]]
            sizes = self.end[own] - self.start[own]
            postings = np.repeat(self.start[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            docs, which = np.unique(self.doc[postings], return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, which, self.score[postings])
            ids, scores = np.append(ids, self.ids[docs[sums > 0]]), np.append(scores, sums[sums > 0])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores, done, step = ids[order], scores[order], done + step, step * 2
        return ids, scores


def ranked(docs: DataFrame, items: dict[int, set[bytes]], how: Ranking) -> DataFrame:
    """``item_id``, ``doc_id``, ``score``: the best documents of each task for each item."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    index = settled(asked_terms(docs, numbers))
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    asked = {item: np.array(sorted(numbers[t] for t in own), int) for item, own in items.items()}
    length = f"CAST(n AS DECIMAL(20)) * {how.length_percent * n_docs} DIV {n_terms}"
    measured = index.select("doc_id", F.expr(f"{100 - how.length_percent} + {length}").cast("long").alias("m"), "terms", "times")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        strata = Strata(pa.Table.from_batches(parts), weights)
        for item, terms in asked.items():
            ids, scores = strata.top(terms, how.top)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int64)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    # Neighbouring strata share a task; a stratum with very many documents gets several.
    dealt = measured.where(F.size("terms") > 0).repartitionByRange(max(1, -(-n_docs // how.docs_each)), "m", "doc_id")
    return dealt.mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, how: Ranking = Ranking()) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``top`` documents with the highest scores above 0
    for each item, or all such documents where there are fewer.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Equal scores go by ascending
    ``doc_id``. Null and empty texts have no terms: such documents count nowhere, such items find nothing.
    Rows without an id take no part. Repeated rows of a document are documents of their own; the rows of
    an ``item_id`` are one item with the terms of all.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // how.item_bytes + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        # The items of a pass go to every task, so their text is bounded.
        own: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            own.setdefault(item, set()).update(terms_of(text.encode()))
        found = found.unionByName(ranked(docs, own, how))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= how.top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
