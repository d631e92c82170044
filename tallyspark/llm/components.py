"""Connected components of links between documents, with one shuffle for each round.

Tasks first reduce their links to as few as connect the same nodes. Then all links of a node meet in one task,
which joins whatever hangs together there and links each node to the smallest of its group. Every round at least halves the longest way between two nodes of a component, so
even long chains take few rounds. They end when each node's only link leads to its component's smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled

ROWS_EACH = 100_000  # links that a task reads


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the smallest node that links lead to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def numbered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of a task's links (first two columns), and both ends of each link as places among them."""
    parts = list(batches)
    sides = [np.asarray(x.column(i)) for i in (0, 1) for x in parts]
    nodes, at = np.unique(np.concatenate([np.zeros(0, np.int64), *sides]), return_inverse=True)
    return nodes, at[: len(at) // 2], at[len(at) // 2 :]


def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's links connect, as few links ``u``, ``v`` in both directions."""
    nodes, a, b = numbered(batches)
    label = smallest_linked(a, b, len(nodes))
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    ends = nodes[label[linked]], nodes[linked]
    for u, v in (ends, ends[::-1]):
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id_a`` (the smaller), ``id_b`` and ``open`` of the links that stand for a task's links ``u``, ``v``."""
    nodes, a, b = numbered(batches)
    label = smallest_linked(a, b, len(nodes))
    # All links of u are here. A u with a smaller neighbour and another one besides is no star's leaf.
    low, high = np.full(len(nodes), len(nodes)), np.full(len(nodes), -1)
    np.minimum.at(low, a, b)
    np.maximum.at(high, a, b)
    unfinished = bool(((low < np.arange(len(nodes))) & (high != low)).any())
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    columns = [pa.array(nodes[label[linked]]), pa.array(nodes[linked]), pa.array(np.full(len(linked), unfinished))]
    yield pa.RecordBatch.from_arrays(columns, names=["id_a", "id_b", "open"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of ``links`` (``id_a``, ``id_b``)
    that is linked with another one."""
    links = settled(links.where("id_a <> id_b").select("id_a", "id_b"))
    size, unfinished = links.count(), True
    while unfinished:
        few = links.select("id_a", "id_b").coalesce(size // ROWS_EACH + 1)
        links = settled(few.mapInArrow(both_ways, "u long, v long").repartition("u").mapInArrow(joined, "id_a long, id_b long, open boolean"))
        size, unfinished = links.agg(F.count("*"), F.max("open")).first()
    ends = links.select(F.col("id_b").alias("node"), F.col("id_a").alias("label"))
    return ends.union(links.select("id_a", "id_a")).groupBy("node").agg(F.min("label").alias("label"))
