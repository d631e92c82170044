"""Token ids as binary files: one id array per file with Elias-Fano coded document boundaries.

Documents are range-partitioned by ``doc_id``, so the files in order hold all documents in
ascending order. Each task writes one file under a name of its own attempt; only files that a
finished task reports belong to the data set, so retried or repeated tasks do no harm.

A file begins with the magic ``TOKENS02`` and the ids, which take 16 bits each if the vocabulary
fits and 32 otherwise. They are written as they are made. Behind them stand the boundaries: the low
part, the high part, the samples for select, the doc ids (64-bit), and last six 64-bit numbers
(documents, bytes of an id, low bits l, bytes of the low part, bytes of the high part, bytes of the
samples). All numbers are little-endian. Boundary i is the number of ids before document i; its low l bits
are packed one after another, and its upper part u sets bit u + i of the high part.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import settled, shared_folder, slices, small_batches, table, texts

MAGIC = b"TOKENS02"
FOOTER = 48  # bytes
SAMPLE = 512  # every so many documents, the file says where the high part's bit stands
# How lower-case word vocabularies cut text of ASCII and Western European letters before they look for
# tokens; a space ends a word.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+| ")
# Words of such letters and visible ASCII but "<", with which the names of special tokens begin.
PLAIN = re.compile(rb"(?:[!-;=-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


@dataclass
class EliasFano:
    """A non-decreasing sequence; ``select(i)`` returns its i-th value without unpacking the rest."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high[at] = 1
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return EliasFano(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), at[::SAMPLE].astype("<i8"))

    def select(self, i: int) -> int:
        start = int(self.samples[i // SAMPLE])
        rest, byte = i % SAMPLE, start // 8
        bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        bits[: start % 8] = 0
        while bits.sum() <= rest:
            rest -= int(bits.sum())
            byte += 1
            bits = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        upper = byte * 8 + int(np.flatnonzero(bits)[rest]) - i
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return upper << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def block(self, first: int) -> np.ndarray:
        """The values from ``first``, a multiple of ``SAMPLE``, to the next such one, both included."""
        count, start = min(SAMPLE + 1, self.n - first), int(self.samples[first // SAMPLE])
        end = int(self.samples[first // SAMPLE + 1]) + 1 if count > SAMPLE else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :]
        upper = np.flatnonzero(bits)[:count] + start - np.arange(first, first + count)
        at = first * self.low_bits
        low = np.unpackbits(self.low[at // 8 : (at + count * self.low_bits + 7) // 8], bitorder="little")[at % 8 :]
        low = low[: count * self.low_bits].reshape(count, self.low_bits).astype(np.int64)
        return (upper << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


class Pieces(dict):
    """The ids of lower-case pieces of words as 32-bit numbers, looked for when first asked for.

    A space has -1. Pieces are remembered until they hold ``most`` characters."""

    def __init__(self, tokenizer, most: int):
        self.model, self.most, self.held = tokenizer.model, most, 0
        # The model knows accented letters as the tokenizer spells them.
        self.spelt = {ord(c): "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}

    def __missing__(self, piece: str) -> bytes:
        if self.held > self.most:
            self.clear()
            self.held = 0
        self.held += len(piece)
        ids = [-1] if piece == " " else [x.id for x in self.model.tokenize(piece if piece.isascii() else piece.translate(self.spelt))]
        self[piece] = found = array("i", ids).tobytes()
        return found


class Encoder:
    """Ids of whole texts. With ``by_word`` it encodes each different word once and looks up the rest.

    That is only for tokenizers that lower-case a text, cut it by ``PIECE`` and encode each piece alone.
    Plain words then go piece by piece, others through the whole tokenizer.
    Words are remembered until they hold ``word_bytes``, and pieces until half of that; then it starts anew.
    """

    def __init__(self, path: str, by_word: bool, word_bytes: int = 3 << 20):
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word, self.word_bytes = Tokenizer.from_file(path), by_word, word_bytes
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        self.pieces = Pieces(self.tokenizer, word_bytes // 2) if by_word else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.held = 0
        self.flat, self.sizes = np.empty(0, self.dtype), np.empty(0, np.int64)

    def whole(self, batch: list[bytes]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in batch], add_special_tokens=False)]

    def learn(self, new: list[bytes]) -> None:
        """Add the ids of the words, which come next in ``known``."""
        plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in new), bool, len(new))
        ended = b"".join([w + b" " for w in compress(new, plain)]).decode().lower()
        coded = np.frombuffer(b"".join(map(self.pieces.__getitem__, PIECE.findall(ended))), np.int32)
        others = self.whole(list(compress(new, ~plain)))
        sizes = np.empty(len(new), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(coded < 0), prepend=-1) - 1
        sizes[~plain] = [len(x) for x in others]
        flat, of_plain = np.empty(sizes.sum(), self.dtype), np.repeat(plain, sizes)
        flat[of_plain] = coded[coded >= 0]
        flat[~of_plain] = np.fromiter(chain.from_iterable(others), self.dtype)
        self.sizes, self.flat = np.append(self.sizes, sizes), np.append(self.flat, flat)
        self.held += sum(map(len, new))

    def ids(self, batch: list[bytes | None]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x, self.dtype) for x in self.whole([x or b"" for x in batch])]
        if self.held > self.word_bytes:
            self.forget()
        known, before = self.known, len(self.known)
        words = [np.fromiter(map(known.__getitem__, (x or b"").split()), np.int64) for x in batch]
        self.learn(list(islice(reversed(known), len(known) - before))[::-1])
        starts, out = np.cumsum(self.sizes) - self.sizes, []
        for at in words:
            n = self.sizes[at]
            out.append(self.flat[np.repeat(starts[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        return out


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]], dtype: np.dtype) -> tuple[list[int], int]:
    """Write the (doc_id, ids) in their order; returns the doc ids and the number of ids."""
    doc_ids, bounds = [], [0]
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(name, buffer_size=1 << 20) as out:
        out.write(MAGIC)
        for doc_id, ids in documents:
            out.write(ids.astype(dtype, copy=False).tobytes())
            doc_ids.append(doc_id)
            bounds.append(bounds[-1] + len(ids))
        coded = EliasFano.encode(np.array(bounds, np.int64))
        footer = [len(doc_ids), dtype.itemsize, coded.low_bits, coded.low.nbytes, coded.high.nbytes, coded.samples.nbytes]
        for part in (coded.low, coded.high, coded.samples, np.array(doc_ids, "<i8"), np.array(footer, "<i8")):
            out.write(part.tobytes())
    return doc_ids, bounds[-1]


class TokenFile:
    """A token file open for reading: ``document(i)`` fetches one document, iteration gives all."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        if self.file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.file.seek(self.file.size() - FOOTER)
        self.n, width, low_bits, *sizes = np.frombuffer(self.file.read(FOOTER), "<i8").tolist()
        self.dtype = np.dtype(f"<u{width}")
        self.file.seek(self.file.size() - FOOTER - 8 * self.n - sum(sizes))
        low, high, samples = (self.file.read(size) for size in sizes)
        self.bounds = EliasFano(self.n + 1, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(samples, "<i8"))
        self.doc_ids = np.frombuffer(self.file.read(8 * self.n), "<i8")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def read(self, start: int, end: int) -> np.ndarray:
        self.file.seek(len(MAGIC) + start * self.dtype.itemsize)
        return np.frombuffer(self.file.read((end - start) * self.dtype.itemsize), self.dtype).astype("<u4")

    def document(self, i: int) -> tuple[int, int, np.ndarray]:
        """(doc_id, ids of the file before it, its ids) of the i-th document."""
        start, end = self.bounds.select(i), self.bounds.select(i + 1)
        return int(self.doc_ids[i]), start, self.read(start, end)

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every document in turn, read in stretches of up to a million ids, or one document."""
        for first in range(0, self.n, SAMPLE):
            bounds = self.bounds.block(first)
            i, n = 0, min(SAMPLE, self.n - first)
            while i < n:
                end = min(n, max(i + 1, int(np.searchsorted(bounds, bounds[i] + (1 << 20), "right")) - 1))
                stretch = self.read(int(bounds[i]), int(bounds[end]))
                for k in range(i, end):
                    yield int(self.doc_ids[first + k]), int(bounds[k]), stretch[bounds[k] - bounds[i] : bounds[k + 1] - bounds[i]]
                i = end


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, by_word: bool = False, file_bytes: int = 64 << 20) -> DataFrame:
    """Encode ``text`` of all ``docs`` into token files under ``folder``; returns the file list.

    One row per file: ``path``, ``n_docs``, ``n_ids`` and ``start``, the ids in all files before it.
    Documents go by ``doc_id``; those without one are written first, with id -2**63. Repeated rows are
    written each. A null text has no ids but the end id. ``folder`` must be shared by all executors.
    ``file_bytes`` is the text that one file holds, about.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // file_bytes))
    ordered = docs.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread takes memory
        encoder = Encoder(tokenizer, by_word)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in slices(batches):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(texts(batch.column("text")))):
                    yield doc_id, ids if end_id is None else np.append(ids, np.uint32(end_id))

        encoded = documents()
        first = next(encoded, None)
        if first:
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            doc_ids, n_ids = write_file(path, chain([first], encoded), np.promote_types(encoder.dtype, np.min_scalar_type(end_id or 0)))
            yield pa.RecordBatch.from_pylist([{"path": path, "first_id": doc_ids[0], "last_id": doc_ids[-1], "n_docs": len(doc_ids), "n_ids": n_ids}])

    with small_batches(docs.sparkSession):
        made = settled(ordered.mapInArrow(write, "path string, first_id long, last_id long, n_docs long, n_ids long"))
    before = Window.orderBy("first_id", "last_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return made.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def token_digests(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read from its file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["path"]) as file:
                    documents = ((d, row["start"] + at, len(ids), zlib.crc32(ids.tobytes())) for d, at, ids in file)
                    while found := list(islice(documents, 10_000)):
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = files.count()
    spread = files.select("path", "start").repartition(max(n, 1), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files and read back. The tokenizer defaults to the lower-case
    word vocabulary in ``TOKENIZER_DIR``, which treats every word alone."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    return token_digests(write_tokens(table(spark, tables_dir, "documents"), path, folder, end_id=2, by_word=tokenizer is None))
