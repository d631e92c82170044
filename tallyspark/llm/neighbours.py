"""Approximate nearest neighbours by inner product: multi-index hashing of learned binary codes.

Vectors get one more component that makes their lengths equal, so that the largest inner product is
the smallest angle. A rotation learned on a bounded sample (principal axes, then alternating between
signs and the best rotation to them) turns each into a 64-bit code whose Hamming distances follow
the angles. Codes are split into four substrings, each with a sorted index. All codes within
4 * (r + 1) - 1 bits of a query's match it in some substring within r bits, so probing those entries
finds them all; r grows until no farther code is likely to hold a nearer vector. Where r asks for more
probes than a look at every code of the block is worth, the codes within the same distance are found by
that look. What is found is ranked by exact inner products.

Vectors and queries are dealt into blocks of bounded size, and every pair of blocks is one group of
work. That holds however alike the vectors are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import settled, table

BITS, PARTS = 64, 4
PART_BITS = BITS // PARTS
PROBE = 32  # codes that can be compared directly in the time that one probe takes
#: By weight, the 16-bit masks that flip so many bits.
MASKS = [np.array([m for m in range(1 << PART_BITS) if m.bit_count() == r], np.uint16) for r in range(PART_BITS + 1)]


@dataclass(frozen=True)
class Search:
    """``top``: neighbours wanted. ``margin``: standard deviations of code distance to search beyond
    what the angle of the last neighbour found suggests; more finds more. ``sample``: vectors that the
    rotation is learned from, at most. ``block``, ``queries``: vectors and queries in a group of work."""

    top: int = 20
    margin: float = 1.5
    sample: int = 20_000
    block: int = 16_384
    queries: int = 1024


def learn_rotation(x: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The matrix that maps a vector to BITS numbers whose signs are its code."""
    width = x.shape[1]
    random = np.random.default_rng(3)
    axes = np.linalg.svd(x.T @ x)[0]
    made = []
    for start in range(0, BITS, width):
        n = min(width, BITS - start)
        own, rotation = x @ axes[:, :n], np.linalg.qr(random.normal(size=(n, n)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(own @ rotation >= 0, 1.0, -1.0).T @ own)
            rotation = (u @ v).T
        made.append(axes[:, :n] @ rotation)
    return np.hstack(made)


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotation >= 0, axis=1, bitorder="little").view("<u8").ravel()


class Index:
    """The codes of one block, with each substring's values sorted."""

    def __init__(self, own: np.ndarray):
        self.codes, parts = own, own[:, None].view(np.uint16)
        self.order = [np.argsort(parts[:, i], kind="stable") for i in range(PARTS)]
        self.starts = [np.searchsorted(parts[o, i], np.arange((1 << PART_BITS) + 1)) for i, o in enumerate(self.order)]

    def matches(self, code: np.uint64, r: int) -> np.ndarray:
        """Rows that differ from the code in exactly ``r`` bits of some substring; some come twice."""
        found = []
        for i, value in enumerate(np.array([code]).view(np.uint16)):
            probes = MASKS[r] ^ value
            start, n = self.starts[i][probes], self.starts[i][probes.astype(int) + 1] - self.starts[i][probes]
            start, n = start[n > 0], n[n > 0]
            found.append(self.order[i][np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        return np.concatenate(found)


def nearest(index: Index, ids: np.ndarray, x: np.ndarray, query: tuple[int, np.ndarray, np.uint64], longest: float, how: Search) -> tuple[np.ndarray, np.ndarray]:
    """(ids, inner products) of the query's best vectors in the block."""
    own_id, q, code = query
    seen, rows, scores = np.zeros(len(ids), bool), np.empty(0, int), np.empty(0)
    length = np.sqrt((q * q).sum())
    for r in range(PART_BITS + 1):
        if PARTS * len(MASKS[r]) * PROBE < len(ids):
            new = index.matches(code, r)
            new = np.unique(new[~seen[new]])
        else:
            new = np.flatnonzero((np.bitwise_count(index.codes ^ code) < PARTS * (r + 1)) & ~seen)
        seen[new] = True
        new = new[ids[new] != own_id]
        # One sum per row, so equal vectors get equal products.
        rows, scores = np.append(rows, new), np.append(scores, (x[new] * q).sum(axis=1))
        best = np.lexsort((ids[rows], -scores))[: how.top]
        rows, scores = rows[best], scores[best]
        if len(rows) == how.top:
            share = np.arccos(np.clip(scores[-1] / (length * longest), -1, 1)) / np.pi
            if PARTS * (r + 1) - 1 >= BITS * share + how.margin * np.sqrt(BITS * share * (1 - share)):
                break
    return ids[rows], scores


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.alias("vector")).where(F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda v: v != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, how: Search = Search()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` for every row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``. A query is not its own neighbour. Ties go to the
    smaller ``vec_id``. Vectors that are null, zero or hold null or non-finite components take no part,
    nor do those without ``vec_id`` or with another length than most. Repeated rows of a ``vec_id``
    count once. With fewer candidates than ``top``, all are returned.
    """
    schema = "query_id long, vec_id long, score double"
    data = usable(vectors)
    size = data.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    data = settled(data.where(F.size("vector") == size["width"]).dropDuplicates(["vec_id"]))
    asked = usable(queries).where(F.size("vector") == size["width"]).dropDuplicates(["vec_id"])
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    longest = data.agg(F.sqrt(F.max(squares))).first()[0]

    def lengthened(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(axis=1, keepdims=True), 0))]) / longest

    # The smallest hashes, from a share of the rows that surely holds enough of them.
    share = min(1.0, 2 * how.sample / size["count"])
    drawn = data.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy(F.xxhash64("vec_id")).limit(how.sample)
    sample = lengthened(np.array([r["vector"] for r in drawn.select("vector").collect()]))
    rotation = learn_rotation(sample)
    blocks, groups = -(-size["count"] // how.block), max(1, -(-asked.count() // how.queries))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = data.withColumn("block", dealt(blocks)).withColumn("part", every(groups))
    right = asked.withColumn("part", dealt(groups)).withColumn("block", every(blocks))

    def matrix(batch: pa.Table) -> np.ndarray:
        return np.asarray(batch["vector"].combine_chunks().flatten()).reshape(batch.num_rows, -1)

    def run(own: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if own.num_rows and asking.num_rows:
            ids, x, q = np.asarray(own["vec_id"]), matrix(own), matrix(asking)
            index = Index(codes(lengthened(x), rotation))
            asked_codes = codes(np.hstack([q, np.zeros((len(q), 1))]), rotation)
            for query in zip(asking["vec_id"].to_pylist(), q, asked_codes):
                found, scores = nearest(index, ids, x, query, longest, how)
                out.append((np.full(len(found), query[0]), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(run, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= how.top).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each row whose ``vec_id`` is divisible by ``every``."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
