"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams (one to three bytes, ASCII letters in lower case), scaled
by inverse document frequency and normalised. Spherical k-means finds a few centroids for each
language in a bounded sample of labelled texts; a new text gets the language of the centroid with
the highest cosine, and counts as rejected if even that is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import settled, slices, table, texts

BUCKETS = 1 << 13
UNKNOWN = "und"


@dataclass
class Centroids:
    """``languages[i]`` is the language of ``vectors[i]``; ``idf`` scales the n-gram counts."""

    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray


def ngram_counts(batch: list[bytes | None]) -> np.ndarray:
    """One row of hashed n-gram counts per text, over the whole text."""
    out = np.zeros((len(batch), BUCKETS), np.float32)
    for i, text in enumerate(batch):
        for start in range(0, len(text or b""), 1 << 20):
            # A space in front of the text; later stretches begin with the last two bytes before them.
            piece = b" " + text[: 1 << 20] if start == 0 else text[start - 2 : start + (1 << 20)]
            x = np.frombuffer(piece.lower() + b" " * (start + (1 << 20) >= len(text)), np.uint8).astype(np.uint32)
            x[(x < 65)] = 32  # digits, signs and white space
            two = x[:-1] << 8 | x[1:]
            three = two[:-1] << 8 | x[2:]
            for grams, salt in ((x, 1), (two, 2), (three, 3)):
                out[i] += np.bincount((grams + np.uint32(salt << 24)) * np.uint32(2654435761) >> np.uint32(19), minlength=BUCKETS)
    return out


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors: farthest-first start, then spherical k-means."""
    centers = [x.mean(axis=0)]
    while len(centers) < min(k, len(x)):
        centers.append(x[np.argmin(np.max(x @ np.array(centers).T, axis=1))])
    c = np.array(centers)
    for _ in range(rounds):
        own = np.argmax(x @ c.T, axis=1)
        c = np.array([x[own == j].mean(axis=0) for j in range(len(c)) if (own == j).any()])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
    return c


def sampled_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang`` and ``text`` of up to ``per_language`` different texts of every value of ``lang``: those
    with the smallest hashes, so reruns agree.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.select("lang", "text", F.xxhash64("text").alias("_hash"))
    # Different texts are counted, not rows: many copies of one text leave the share of the others as it is.
    counts = usable.select("lang", "_hash").distinct().groupBy("lang").count()
    # Twice the wanted share by hash, and the smallest hashes of those: no language is sorted whole.
    share = ((2 * per_language / F.col("count") - 0.5) * 2.0**64).cast("long")
    bounds = counts.select("lang", F.when(F.col("count") > 2 * per_language, share).otherwise(2**63 - 1).alias("_bound"))
    drawn = usable.join(F.broadcast(bounds), "lang").where(F.col("_hash") <= F.col("_bound")).groupBy("lang", "_hash").agg(F.first("text").alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    return drawn.withColumn("_n", first).where(F.col("_n") <= per_language).select("lang", "text")


def texts_with_ngram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket of n-grams, how many of the texts have it; the last row counts all texts."""
    found = np.zeros(BUCKETS + 1, np.int64)
    for part in slices(batches):
        for start in range(0, part.num_rows, 1024):
            grams = ngram_counts(texts(part.slice(start, 1024).column("text")))
            found += np.append((grams > 0).sum(axis=0), len(grams))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)], names=["bucket", "n"])


def fit(labelled: DataFrame, per_language: int = 500, clusters: int = 4) -> Centroids:
    """Centroids of every value of ``lang``, from at most ``per_language`` different whole texts of each;
    rows without a text or language take no part. Each language is clustered in a task of its own, so
    only the centroids come together in one place.
    """
    sample = settled(sampled_texts(labelled, per_language))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in sample.mapInArrow(texts_with_ngram, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    idf = np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + 1

    def centroids(group: pa.Table) -> pa.Table:
        c = cluster(tfidf(ngram_counts(sorted(texts(group.column("text")))), idf), clusters).astype(np.float32)
        return pa.table({"lang": pa.array([group.column("lang")[0].as_py()] * len(c), pa.string()), "vector": pa.array([v.tobytes() for v in c], pa.binary())})

    rows = sorted(sample.groupBy("lang").applyInArrow(centroids, "lang string, vector binary").collect())
    vectors = np.frombuffer(b"".join(r["vector"] for r in rows), np.float32).reshape(-1, BUCKETS)
    return Centroids([r["lang"] for r in rows], vectors, idf)


def predict(docs: DataFrame, model: Centroids, min_cosine: float = 0.2) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_rejected``.

    ``lang_pred`` is the nearest language; ``lang_rejected`` says that its cosine is under
    ``min_cosine``, so the text is likely in none of them. A text that is null or has no letter is
    ``und`` with score 0 and rejected, as is every text if the model is empty. The whole text counts.
    """
    docs = docs.drop("lang_pred", "score", "lang_rejected")
    lettered = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(iter([whole])):
                for start in range(0, part.num_rows, 1024):
                    batch = part.slice(start, 1024)
                    known = np.array(batch.column("_letters").to_pylist(), bool) & bool(model.languages)
                    score, names = np.zeros(batch.num_rows), np.full(batch.num_rows, UNKNOWN, object)
                    if known.any():
                        cosine = tfidf(ngram_counts(texts(batch.column("text"))), model.idf) @ model.vectors.T
                        score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)
                        names = np.where(known, np.array(model.languages, object)[cosine.argmax(axis=1)], UNKNOWN)
                    made = [pa.array(names.tolist(), pa.string()), pa.array(score.astype(float)), pa.array((score < min_cosine) | ~known)]
                    yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *made], names=[*columns, "lang_pred", "score", "lang_rejected"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return lettered.mapInArrow(run, f"{fields}, lang_pred string, score double, lang_rejected boolean")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by ``doc_id``, is held out of the fit."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out).select("text", "lang"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
