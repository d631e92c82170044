"""Variable-capacity best-fit packing of documents into training sequences.

Sequences may have any of several permitted lengths. Documents are placed longest first, each in the
open bin that it fills best; if none has room, the bin size that costs least for each word it can
expect to hold is opened. In the end every bin shrinks to the smallest permitted length that holds
its contents. Tasks pack their own rows a block at a time: nothing is shuffled, memory is bounded by
the block, and a lost task packs the same rows again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import slices, table, texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Lengths:
    """``permitted``: sequence lengths in words, each document counting one more for its end mark.
    ``overhead``: cost of a sequence besides its length, in words. ``block_bytes``: text packed at a
    time, about."""

    permitted: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: int = 64
    block_bytes: int = 32 << 20


def pack(sizes: list[int], how: Lengths) -> list[tuple[int, list[int]]]:
    """(length, indexes of its items) for each bin. No size exceeds the largest permitted length."""
    permitted = sorted(how.permitted)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, smallest = sum(sizes), min(sizes, default=0)
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if an open bin has exactly r words of room
    for i in order:
        size = sizes[i]
        left -= size
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:

            def cost(length: int, size: int = size) -> tuple[float, int]:
                spare = length - size
                return (length + how.overhead) / (size + (min(spare, left) if spare >= smallest else 0)), length

            room, k = min((x for x in permitted if x >= size), key=cost), len(bins)
            bins.append([])
        bins[k].append(i)
        if room := room - size:
            by_room.setdefault(room, []).append(k)
            rooms |= 1 << room
    return [(next(x for x in permitted if x >= sum(sizes[i] for i in own)), own) for own in bins]


def pieces(text: bytes, most: int) -> list[tuple[int, int, bytes]]:
    """(first word, number of words, text) of stretches of up to ``most`` words that make up the text."""
    n = len(text.split())
    if n <= most:
        return [(0, n, text)]
    cuts = [0, *[m.start() for i, m in enumerate(WORD.finditer(text)) if i and i % most == 0], len(text)]
    return [(i * most, min(most, n - i * most), text[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


PIECE = pa.struct([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("text", pa.string())])


def pack_documents(docs: DataFrame, how: Lengths = Lengths()) -> DataFrame:
    """One row per sequence: ``length``, ``used`` and ``pieces`` (``doc_id``, ``first_word``,
    ``n_words``, ``text``), in order.

    Every row is packed, repeated ones too, and every character of its text is in some piece: a
    document longer than the largest length is cut before a word. A null or empty text takes up its
    end mark only.
    """
    most = max(how.permitted) - 1

    def packed(block: list[dict]) -> pa.RecordBatch:
        found = pack([x["n_words"] + 1 for x in block], how)
        rows = [{"length": n, "used": sum(block[i]["n_words"] + 1 for i in own), "pieces": [block[i] for i in own]} for n, own in found]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("length", pa.int64()), ("used", pa.int64()), ("pieces", pa.list_(PIECE))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                for first, n, piece in pieces(text or b"", most):
                    block.append({"doc_id": doc_id, "first_word": first, "n_words": n, "text": piece.decode()})
                size += len(text or b"")
            if size >= how.block_bytes:
                yield packed(block)
                block, size = [], 0
        if block:
            yield packed(block)

    kind = "array<struct<doc_id: long, first_word: long, n_words: long, text: string>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"length long, used long, pieces {kind}")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences, with the ids of the documents in each."""
    packed = pack_documents(table(spark, tables_dir, "documents"))
    return packed.select("length", "used", packed["pieces.doc_id"].alias("doc_ids"), "pieces")
