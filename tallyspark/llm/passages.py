"""Substring deduplication: remove passages that an earlier document holds.

A window of ``length`` words is assigned to its anchor, the four-word sequence in it with the smallest
hash, so equal windows have equal anchors. Neighbouring windows mostly share theirs and travel as one
stretch of words.

1. Anchors are counted over all documents. Only those that different documents hold matter.
2. Stretches of such anchors are dealt into shards by anchor. A task sends each different stretch once,
   and the shard keeps its first document. An anchor that very many documents hold would fill a shard with
   stretches that differ in their ends; its windows go one by one, dealt by their own hash.
3. Each shard is indexed as a compressed FM-index, through which its stretches are streamed: backward
   search finds every window's occurrences, and among them the first document.
4. A window is removed from each document after that one. The texts are read again, without the words
   that removed windows cover.

Windows are compared by 32 bits of each word's hash, so different ones are taken for equal only if all
their differing words collide at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices, spare_names, table, texts
from .fm_index import FMIndex
from .hashing import U, sequence_hashes, word_hashes

ANCHOR = 4  # words
ANCHOR_BITS = U((1 << 48) - 1)  # enough to tell most anchors apart; equal ones only make more windows candidates
COMMON = 1000  # documents from which an anchor's windows go one by one
SHARD_BYTES = 4 << 20  # of text for each shard
SEEN = 500_000  # stretches that a task remembers to have sent


def stretches(batch: list[bytes | None], length: int) -> tuple[np.ndarray, ...]:
    """(word hashes, bounds of texts, anchor, first window and end of windows of each stretch)."""
    words, bounds = word_hashes(batch)
    least, width = sequence_hashes(words, ANCHOR), length - ANCHOR + 1
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        done += step
    # Windows that reach over the end of a text do not count.
    sizes = np.diff(bounds)
    inside = np.arange(len(words)) < np.repeat(bounds[1:] - length + 1, sizes)
    valid = np.flatnonzero(inside[: len(least)])
    if not len(valid):
        none = np.empty(0, np.int64)
        return words, bounds, none.astype(U), none, none
    new = np.concatenate([[True], (np.diff(valid) != 1) | (least[valid[1:]] != least[valid[:-1]])])
    starts = valid[new]
    ends = np.append(valid[np.flatnonzero(new)[1:] - 1], valid[-1]) + 1
    return words, bounds, least[starts] & ANCHOR_BITS, starts, ends


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``anchor`` of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, bounds, anchor, starts, _ = stretches(texts(batch.column("text")), length)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), anchor.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "anchors"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, anchors array<long>").select("doc_id", F.explode("anchors").alias("anchor"))


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The ``anchors`` that different documents hold, and whether they do so ``often``."""
    # One shuffle serves both the counts and the join with them. Spark would filter nulls on one side only, and shuffle twice.
    found = anchors(docs, length).where("doc_id IS NOT NULL AND anchor IS NOT NULL").repartition("anchor")
    counts = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return found.join(counts.where("first < last").select("anchor", (F.col("n") >= COMMON).alias("often")), "anchor")


def unsent(stretch: pa.RecordBatch, sent: dict[int, int]) -> pa.Array:
    """Which stretches are new, or from an earlier document than all equal ones in ``sent`` so far."""
    if len(sent) > SEEN:
        sent.clear()
    new = []
    for doc_id, words in zip(stretch.column("doc_id").to_pylist(), stretch.column("words").to_pylist()):
        key = hash(words)
        new.append(key not in sent or doc_id < sent[key])
        if new[-1]:
            sent[key] = doc_id
    return pa.array(new, pa.bool_())


def shared_stretches(docs: DataFrame, length: int, once: bool = False) -> DataFrame:
    """``doc_id``, ``version``, ``at`` (first word), ``words`` (their hashes) and ``route`` of the
    stretches whose anchors are in the columns ``rare`` and ``common``. With ``once``, a task leaves out
    most copies of a stretch that it sent before, but never the first document's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in slices(batches):
            words, bounds, anchor, starts, ends = stretches(texts(batch.column("text")), length)
            rare, common = (np.isin(anchor.view(np.int64), np.asarray(batch.column(c).flatten())) for c in ("rare", "common"))
            each = np.repeat(starts[common] - np.cumsum((ends - starts)[common]) + (ends - starts)[common], (ends - starts)[common]) + np.arange((ends - starts)[common].sum())
            route = np.concatenate([anchor[rare], sequence_hashes(words, length)[each] if len(each) else anchor[:0]])
            start, end = np.concatenate([starts[rare], each]), np.concatenate([ends[rare], each + 1]) + length - 1
            doc, n = np.searchsorted(bounds, start, "right") - 1, end - start
            held = words.astype(np.uint32)[np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            offsets = np.concatenate([[0], np.cumsum(n * 4)]).astype(np.int32)
            found = pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    batch.column("version").take(pa.array(doc)),
                    pa.array(start - bounds[doc], pa.int32()),
                    pa.array(route.view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(held)]),
                ],
                names=["doc_id", "version", "at", "route", "words"],
            )
            yield found.filter(unsent(found, sent)) if once else found

    return docs.mapInArrow(run, "doc_id long, version long, at int, route long, words binary")


def first_documents(stretch: DataFrame, length: int) -> DataFrame:
    """``k1``, ``k2`` and ``first``, the first document of each window in turn, for each stretch of a ``shard``."""

    def run(own: pa.Table) -> pa.Table:
        binary = own["words"].combine_chunks()
        sizes = np.diff(np.frombuffer(binary.buffers()[1], np.int32)[binary.offset : binary.offset + len(binary) + 1]) // 4
        _, symbols = np.unique(np.frombuffer(b"".join(binary.to_pylist()), np.uint32), return_inverse=True)
        # Each stretch is followed by a 0, which no window contains.
        text = np.zeros(len(symbols) + len(sizes), np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols + 1
        index = FMIndex(text, np.repeat(np.asarray(own["doc_id"]), sizes + 1), length)
        n = sizes - length + 1
        least = index.least_owners(np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum()), length)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(least))
        return pa.table([own["k1"], own["k2"], lists], names=["k1", "k2", "first"])

    return stretch.groupBy("shard").applyInArrow(run, "k1 long, k2 int, first array<long>")


def remove_repeated(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, plus ``n_words`` (before) and ``n_removed``.

    Each word goes that is covered by a window of ``length`` words (5 at least) which also starts in a
    document with a smaller ``doc_id``, judged on the texts as they come. The other words are joined by
    single spaces. All rows and columns are kept. A null text has no words and becomes empty. A row
    without ``doc_id`` loses nothing and takes nothing from others. Rows that repeat a ``doc_id`` count
    as one document.
    """
    docs = docs.drop("n_words", "n_removed")
    version, windows_of = spare_names(docs, "version", "windows")
    versions = docs.withColumn(version, F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))

    shared = shared_anchors(docs.where("doc_id IS NOT NULL"), length)
    own = shared.repartition("doc_id").groupBy("doc_id").agg(*[F.collect_set(F.when(F.col("often") == often, F.col("anchor"))).alias(name) for name, often in (("rare", False), ("common", True))])
    keys = {"k1": F.xxhash64("words"), "k2": F.hash("words")}
    known = versions.join(own, "doc_id", "left").select("doc_id", F.col(version).alias("version"), "text", "rare", "common")
    # One shuffle serves both the reduction to different stretches and the shards.
    dealt = shared_stretches(known, length, once=True).select("doc_id", "words", F.pmod("route", F.lit(shards)).alias("shard")).repartition("shard")
    first = first_documents(dealt.groupBy("shard", "words").agg(F.min("doc_id").alias("doc_id")).withColumns(keys), length)

    windows = F.filter(F.transform("first", lambda f, i: F.when(f < F.col("doc_id"), F.col("at") + i)), lambda w: w.isNotNull())
    repeated = shared_stretches(known, length).withColumns(keys).select("doc_id", "version", "at", "k1", "k2").join(first, ["k1", "k2"]).select("doc_id", "version", windows.alias("w")).where(F.size("w") > 0)
    removed = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("version", "w")).alias(windows_of))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counted = [], []
            for text, own, found in zip(texts(batch.column("text")), batch.column(version).to_pylist(), batch.column(windows_of).to_pylist()):
                words = (text or b"").split()
                starts = np.array(sorted({at for x in found or () if x["version"] == own for at in x["w"]}), np.int64)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts] += 1
                edges[starts + length] -= 1
                stay = np.cumsum(edges[:-1]) == 0
                kept.append(b" ".join(compress(words, stay.tolist())) if len(starts) else b" ".join(words))
                counted.append((len(words), len(words) - int(stay.sum())))
            made = {"text": pa.array(kept, pa.binary()).cast(pa.string())}
            rest = [pa.array(x, pa.int64()) for x in zip(*counted)]
            yield pa.RecordBatch.from_arrays([*[made.get(c, batch.column(c)) for c in columns], *rest], names=[*columns, "n_words", "n_removed"])

    schema = docs.limit(0).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return versions.join(removed, "doc_id", "left").mapInArrow(run, schema)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without the passages of 13 words or more that an earlier one holds."""
    kept = remove_repeated(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
