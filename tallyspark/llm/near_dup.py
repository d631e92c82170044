"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

1. Each document becomes a set of hashed word shingles and a MinHash signature. Documents with equal
   sets form a class; only the one with the smallest ``doc_id`` goes on.
2. Documents that agree in a whole band of the signature are candidates. A bucket is not expanded
   into pairs: its first member is compared with the others, which mostly holds the bucket together.
3. For a candidate pair, signatures are compared a stretch at a time; the pair is dropped once the
   posterior chance of reaching the threshold is below the accepted chance of a miss. Surviving pairs
   are confirmed on their full shingle sets, taken from the texts again.
4. Where members of a bucket still belong to several components, all their other pairs are compared
   inside tasks, first by signature: of the plausible pairs only those leave the task that hold a
   cluster together. Each document then goes to its cluster once, with its shingle set, and is compared
   exactly with the plausible ones there. Copies that are almost similar enough make many candidates
   and few links, so their pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import settled, slices, table, texts
from .components import connected_components
from .hashing import U, mix, sequence_hashes, word_hashes

BLOCK = 2 << 20  # hashes of a bucket or cluster that meet in one task


@dataclass(frozen=True)
class MinHash:
    """``percent``: least Jaccard similarity of a link. With ``bands`` times ``rows`` hashes, a pair at
    0.8 shares no band with chance (1 - 0.8**rows)**bands, 5e-6 here. ``miss``: posterior chance of a
    link at which a candidate may be dropped. ``stretch``: hashes compared at a time."""

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    miss: float = 1e-6
    stretch: int = 40


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted set of a text's hashed shingles of ``n`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    if len(words) < n:
        return mix(sequence_hashes(words, len(words)) + U(len(words)))
    found = np.sort(sequence_hashes(words, n))
    return found[np.append(True, found[1:] != found[:-1])]


def shingle_sets(batch: list[bytes | None], n: int) -> list[np.ndarray]:
    hashes, bounds = word_hashes([x and x.lower() for x in batch])
    return [shingles(hashes[a:b], n) for a, b in zip(bounds, bounds[1:])]


def signature(shingle_set: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    x, least = (shingle_set >> U(32)).astype(np.uint32), np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(x), 1024):
        least = np.minimum(least, (x[start : start + 1024, None] * factors + offsets).min(axis=0))
    return least


def signatures(docs: DataFrame, how: MinHash) -> DataFrame:
    """``doc_id``, ``own_id``, ``n_shingles``, the set's hash ``h1``, ``h2``, one key per band, and ``sketch``: the lowest
    byte of each hash, which is what pairs are compared by."""
    random = np.random.default_rng(8)
    factors, offsets = random.integers(0, 2**32, (2, how.bands * how.rows), np.uint32)
    factors |= np.uint32(1)
    number = mix(np.arange(how.bands, dtype=U) + U(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(texts(batch.column("text")), how.words)
            signed = np.array([signature(x, factors, offsets) for x in sets])
            keys = np.repeat(number[None], len(sets), axis=0)
            for row in signed.reshape(len(sets), how.bands, how.rows).transpose(2, 0, 1):
                keys = mix(keys + row)
            digest = [[int(mix(x + U(i)).sum(dtype=U)) if len(x) else 0 for x in sets] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("own_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    *[pa.array(np.array(x, U).view(np.int64)) for x in digest],
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, how.bands, np.int32), keys.view(np.int64).ravel()),
                    pa.array([x.tobytes() for x in signed.astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "own_id", "n_shingles", "h1", "h2", "keys", "sketch"],
            )

    return docs.select("doc_id", "own_id", "text").mapInArrow(run, "doc_id long, own_id long, n_shingles long, h1 long, h2 long, keys array<long>, sketch binary")


def least_matches(how: MinHash, stretch: int, values: int) -> list[tuple[int, int]]:
    """(hashes compared, matches below which a pair is dropped) for each stretch.

    The similarity is uniform a priori; parts of hashes that take so many ``values`` match with chance
    s + (1 - s) / values.
    """
    s = (np.arange(4000) + 0.5) / 4000
    match, linked = s + (1 - s) / values, s >= how.percent / 100
    out = []
    for n in range(stretch, how.bands * how.rows + 1, stretch):
        for m in range(n + 1):
            log = m * np.log(match) + (n - m) * np.log1p(-match)
            chance = np.exp(log - log.max())
            if chance[linked].sum() >= how.miss * chance.sum():
                out.append((n, m))
                break
    return out


def plausible(pairs: DataFrame, sketches: DataFrame, how: MinHash) -> DataFrame:
    """The pairs ``a``, ``b`` that survive the sequential comparison of their sketches."""
    limits = least_matches(how, how.stretch, 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = np.arange(batch.num_rows)
            sides = [np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, how.bands * how.rows) for x in ("sa", "sb")]
            matches, start = np.zeros(len(left), int), 0
            for n, least in limits:
                matches = matches + (sides[0][left, start:n] == sides[1][left, start:n]).sum(axis=1)
                left, matches, start = left[matches >= least], matches[matches >= least], n
            yield batch.select(["a", "b"]).take(pa.array(left))

    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias("s" + side), F.col("n_shingles").alias("n" + side))
    both = pairs.join(of("b"), "b").join(of("a"), "a")
    # Sets whose sizes differ by more than the threshold allows cannot be linked.
    sized = both.where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * how.percent)
    return sized.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, how: MinHash) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. Rows of one ``a`` mostly come in a row,
    so its set is made once for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = None, np.empty(0, U)
        for batch in slices(slices(batches, "ta"), "tb"):
            a, ta, linked = batch.column("a").to_pylist(), batch.column("ta"), []
            for i, other in enumerate(shingle_sets(texts(batch.column("tb")), how.words)):
                if a[i] != known:
                    known, own = a[i], shingle_sets(texts(ta.slice(i, 1)), how.words)[0]
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(common > 0 and 100 * common >= how.percent * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias("t" + side))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def shingled(docs: DataFrame, how: MinHash) -> DataFrame:
    """``doc_id`` and ``shingles``, the sorted set of hashed shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = pa.array([x.tobytes() for x in shingle_sets(texts(batch.column("text")), how.words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def joining_pairs(group: pa.Table, how: MinHash, limits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of the plausible pairs with different ``label``, enough to join all labels that they connect. With
    ``shingles``, only pairs that are similar enough count. Rows of one ``block`` are compared with each
    other if there is no other block, else with the other's."""
    doc, block, sizes, label = (np.asarray(group[x]) for x in ("doc_id", "block", "n_shingles", "label"))
    label, pairs = label.copy(), []
    sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(doc), -1)
    exact, within = "shingles" in group.column_names, (block == block[0]).all()
    if exact:
        values, numbers = np.unique(np.frombuffer(b"".join(group["shingles"].to_pylist()), U), return_inverse=True)
        sets, mine = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(values), bool)
    for i in range(len(doc) - 1):
        if (label == label[0]).all():
            break
        left = i + 1 + np.flatnonzero((label[i + 1 :] != label[i]) & (within | (block[i + 1 :] != block[i])))
        left = left[np.minimum(sizes[left], sizes[i]) * 100 >= np.maximum(sizes[left], sizes[i]) * how.percent]
        matches, start = np.zeros(len(left), int), 0
        for n, least in limits:
            if not len(left):
                break
            matches = matches + (sketch[left, start:n] == sketch[i, start:n]).sum(axis=1)
            left, matches, start = left[matches >= least], matches[matches >= least], n
        if exact and len(left):
            mine[sets[i]] = True
            common = np.add.reduceat(mine[np.concatenate([sets[k] for k in left])], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            mine[sets[i]] = False
            left = left[100 * common >= how.percent * (sizes[i] + sizes[left] - common)]
        for k in left:
            if label[k] != label[i]:
                pairs.append((int(doc[i]), int(doc[k])))
                label[label == label[k]] = label[i]
    return pairs


def joined_in_groups(members: DataFrame, held: DataFrame, how: MinHash) -> DataFrame:
    """``id_a``, ``id_b``: pairs that join the labels of ``members`` (``key``, ``doc_id``, ``label``, ``weight``
    in hashes) of one key. ``held`` has what documents are compared by."""
    limits = least_matches(how, how.stretch, 256)
    apart = members.groupBy("key").agg(F.min("label").alias("_a"), F.max("label").alias("_b"), F.sum("weight").alias("_n")).where("_a < _b")
    # Blocks of a key meet two by two; nearly all keys are one block.
    blocks = members.join(apart.select("key", F.ceil(F.col("_n") / BLOCK).alias("_blocks")), "key")
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("doc_id"), "_blocks")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    grouped = blocks.select("doc_id", "label", "block", F.xxhash64("key", F.least("block", "_other"), F.greatest("block", "_other")).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if pairs := joining_pairs(pa.Table.from_batches(parts), how, limits):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], names=["id_a", "id_b"])

        parts, current = [], None
        for batch in batches:
            group = np.asarray(batch.column("group"))
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)] if len(group) else []
            for start, end in zip(cuts, cuts[1:]):
                if parts and group[start] != current:
                    yield from found(parts)
                    parts = []
                parts, current = [*parts, batch.slice(start, end - start)], group[start]
        if parts:
            yield from found(parts)

    return grouped.join(held, "doc_id").repartition("group").sortWithinPartitions("group").mapInArrow(run, "id_a long, id_b long")


def row_key() -> Column:
    """Stands for a document: rows with one ``doc_id`` and different texts are different documents."""
    return F.xxhash64("doc_id", "text")


def grouped_documents(docs: DataFrame, how: MinHash) -> DataFrame:
    """What ``near_duplicates`` returns, and the ``row_key`` of each row as ``_key``."""
    # From here to the last step, documents go by their key.
    keyed = docs.select(F.when(F.col("doc_id").isNotNull(), row_key()).alias("doc_id"), "text", F.col("doc_id").alias("own_id"))
    signed = settled(signatures(keyed, how))
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = named.groupBy("h1", "h2").agg(F.min(F.struct("own_id", "doc_id")).alias("_first")).select("h1", "h2", F.col("_first.own_id").alias("own_id"), F.col("_first.doc_id").alias("first_id"))
    chosen = named.join(first.select("h1", "h2", "first_id"), ["h1", "h2"]).where("doc_id = first_id").dropDuplicates(["doc_id"])

    members = chosen.select("doc_id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_b")).where("a < _b").select("key", "a")
    members = settled(members.join(shared, "key"))
    involved = members.select("doc_id").distinct()
    sketches = settled(chosen.select("doc_id", "n_shingles", "sketch").join(involved, "doc_id", "left_semi"))
    whole = settled(keyed.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    pairs = members.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = confirmed(plausible(pairs, sketches, how), whole, how).select(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
    stars = connected_components(links)
    edges = stars.select(F.col("label").alias("id_a"), F.col("node").alias("id_b"))
    labels = involved.join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("label", "doc_id").alias("label"))

    weighed = members.select("key", "doc_id").join(labels, "doc_id").withColumn("weight", F.lit(how.bands * how.rows))
    clusters = connected_components(joined_in_groups(weighed, sketches, how).unionByName(edges)).select(F.col("node").alias("doc_id"), F.col("label").alias("key"))
    weighed = clusters.join(labels, "doc_id").join(sketches.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id")
    more = joined_in_groups(weighed, sketches.join(shingled(whole, how), "doc_id"), how)
    stars = connected_components(more.unionByName(edges))

    # The smallest id of a component stands for it; of several texts with that id, the one with the smallest key.
    first = first.join(stars.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn("label", F.coalesce("label", "first_id"))
    least = first.groupBy("label").agg(F.min(F.struct("own_id", "first_id")).alias("_least"))
    first = first.join(least, "label").select("h1", "h2", F.col("_least.own_id").alias("least_id"), F.col("_least.first_id").alias("least_key"))
    grouped = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    out = signed.select("doc_id", "own_id", "n_shingles", *[F.when(grouped, F.col(h)).alias(h) for h in ("h1", "h2")]).join(first, ["h1", "h2"], "left")
    kept = F.coalesce(F.col("least_key") == F.col("doc_id"), F.lit(True))
    return out.select(F.col("own_id").alias("doc_id"), "n_shingles", F.coalesce("least_id", "own_id").alias("component_id"), kept.alias("kept"), F.col("doc_id").alias("_key"))


def near_duplicates(docs: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to; ``kept`` says that the row is the one
    that stands for its component. A text without words is linked with nothing. A row without ``doc_id``
    is linked with nothing, has a null ``component_id`` and is kept. Equal rows get equal results; rows
    that share a ``doc_id`` but not the text are compared like any others.
    """
    return grouped_documents(docs, how).drop("_key")


def without_near_duplicates(docs: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """One row of ``docs`` for each group of linked documents, the one with the smallest ``doc_id``;
    rows without ``doc_id`` stay."""
    dropped = grouped_documents(docs, how).where("NOT kept").select("_key").distinct()
    named = docs.where("doc_id IS NOT NULL").withColumn("_key", row_key())
    left = named.join(dropped, "_key", "left_anti").dropDuplicates(["_key"])
    return left.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), MinHash(words=4))
