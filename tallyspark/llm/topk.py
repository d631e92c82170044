"""Exact search for the largest integer inner products, by a uniform threshold in three phases.

The components of the vectors are cut into a few segments. A vector's score with a query is the sum of
its segments' scores, and each segment ranks the vectors in a list of its own.

1. Every block of vectors takes the best of each of its lists, adds up their whole scores and sends the
   highest. The k-th highest of all blocks is a safe cutoff: the query's k-th best score is no lower.
2. The cutoff goes back to all blocks with the queries. A vector that reaches it must reach its equal
   share (cutoff / segments) in some list, so the entries above that share suffice.
3. The scores of these entries are added up over the remaining lists. Those that reach the cutoff leave
   the block, at most k for a query, and are ranked.

Blocks of vectors and groups of queries have bounded sizes, and each pair of them is one group of work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import settled, table

#: Vectors of whole numbers up to this length have products below 2**53, which doubles hold exactly.
LONGEST = 2.0**26


@dataclass(frozen=True)
class Search:
    """``top``: results wanted. ``scale``: components count as floor(scale * x). ``segments``: lists that a
    score is the sum of. ``block``, ``queries``: vectors and queries in a group of work. ``cells``: scores
    that a task holds at a time."""

    top: int = 20
    scale: int = 64
    segments: int = 2
    block: int = 8192
    queries: int = 4096
    cells: int = 1 << 21


def matrix(batch: pa.Table) -> np.ndarray:
    return np.asarray(batch["vector"].combine_chunks().flatten()).reshape(batch.num_rows, -1)


def list_scores(own: pa.Table, asking: pa.Table, how: Search) -> Iterator[tuple[pa.Table, list[np.ndarray], np.ndarray]]:
    """(some queries, for each segment all vectors' scores with them, which vectors are the query itself)."""
    if not own.num_rows or not asking.num_rows:
        return
    x, ids = matrix(own), np.asarray(own["vec_id"])
    cuts = np.linspace(0, x.shape[1], how.segments + 1).astype(int)
    step = max(1, how.cells // len(ids))
    for start in range(0, asking.num_rows, step):
        some = asking.slice(start, step)
        q = matrix(some)
        yield some, [q[:, a:b] @ x[:, a:b].T for a, b in zip(cuts, cuts[1:])], np.asarray(some["query_id"])[:, None] == ids


def local_best(own: pa.Table, asking: pa.Table, how: Search) -> pa.Table:
    """Phase 1: ``query_id`` and the ``best`` whole scores among the first entries of the block's lists."""
    ids, best = [], []
    for some, lists, itself in list_scores(own, asking, how):
        n = min(how.top + 1, itself.shape[1])  # the query itself may be among them
        first = np.hstack([np.argpartition(-scores, n - 1, axis=1)[:, :n] for scores in lists])
        first.sort(axis=1)
        whole = sum(np.take_along_axis(scores, first, axis=1) for scores in lists)
        again = np.hstack([np.zeros((len(first), 1), bool), first[:, 1:] == first[:, :-1]])
        whole[again | np.take_along_axis(itself, first, axis=1)] = -np.inf
        whole = -np.sort(-whole, axis=1)[:, : how.top]
        ids += some["query_id"].to_pylist()
        best += [row[row > -np.inf].astype(int) for row in whole]
    return pa.table({"query_id": pa.array(ids, pa.int64()), "best": pa.array(best, pa.list_(pa.int64()))})


def sufficient(own: pa.Table, asking: pa.Table, how: Search) -> pa.Table:
    """Phases 2 and 3: ``query_id``, ``vec_id``, ``score`` of the block's vectors that reach the query's cutoff."""
    ids, found = np.asarray(own["vec_id"]), []
    for some, lists, itself in list_scores(own, asking, how):
        cutoff = np.asarray(some["cutoff"].cast(pa.float64()).fill_null(-np.inf))
        reached = np.zeros(itself.shape, bool)
        for scores in lists:
            reached |= scores >= (cutoff / how.segments)[:, None]
        rows, vectors = np.nonzero(reached & ~itself)
        whole = sum(scores[rows, vectors] for scores in lists)
        enough = whole >= cutoff[rows]
        rows, vectors, whole = rows[enough], vectors[enough], whole[enough]
        order = np.lexsort((ids[vectors], -whole, rows))
        rows, vectors, whole = rows[order], vectors[order], whole[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < how.top
        found.append((np.asarray(some["query_id"])[rows[best]], ids[vectors[best]], whole[best].astype(int)))
    columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (whole numbers, as doubles) of the rows that take part, one for each ``vec_id``."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"))
    short = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v) <= LONGEST**2
    return rows.where(short).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, how: Search = Search()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` for every row of ``queries``: the ``top`` highest
    scores among all ``vectors`` but the query's own, or all of them where there are fewer.

    Both tables have ``vec_id`` and ``embedding``. Ties go to the smaller ``vec_id``. Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows without ``vec_id``. Of several vectors
    with one ``vec_id``, the smallest counts. Vectors are only compared with others of as many components, and
    take no part if they are longer than 2**26 after scaling, where scores could be inexact.
    """
    data = settled(whole_vectors(vectors, how.scale))
    asked = settled(whole_vectors(queries, how.scale).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector")))
    blocks, groups = (max(1, -(-side.count() // most)) for side, most in ((data, how.block), (asked, how.queries)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key, F.lit(1)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "block", "part"]
    width = F.size("vector").alias("width")
    own = data.select("*", width, dealt("vec_id", blocks).alias("block")).withColumn("part", every(groups))

    def in_blocks(asking: DataFrame, work: Callable[[pa.Table, pa.Table, Search], pa.Table], schema: str) -> DataFrame:
        sent = asking.select("*", width, dealt("query_id", groups).alias("part")).withColumn("block", every(blocks))
        return own.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(lambda vectors, queries: work(vectors, queries, how), schema)

    lists = in_blocks(asked, local_best, "query_id long, best array<long>")
    # Each block's list is short, so a query's lists are too: top numbers for each block of vectors.
    gathered = lists.select("query_id", F.explode("best").alias("cutoff"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("cutoff")))
    cutoffs = gathered.withColumn("place", place).where(F.col("place") == how.top).drop("place")
    found = in_blocks(asked.join(cutoffs, "query_id", "left"), sufficient, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= how.top).select("query_id", "rank", "vec_id", "score")


def top_k(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 highest scores of each row whose ``vec_id`` is divisible by ``every``, against all rows."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0))
