"""Mixing sources to target weights by Pareto order sampling.

Each source gets a word budget. What the budget holds of whole copies of the source is certain; the
rest is a sample without replacement: every document gets a random rank, its random odds divided by
its inclusion odds, and the lowest ranks are taken until the words are used up. The cut is found by
refining a histogram of the ranks, so no task ever sorts or holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import n_words, settled, table

DIGITS = 4096  # rank intervals in each refinement


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Word target of each source: ``share`` of all words by weight, at most ``max_copies`` times the
    source's words; what exceeds that goes to the others by weight. One row per source passes here."""
    every = Window.orderBy("_unnamed", "_source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1).cast("double")
    limit = F.col("source_size") * float(max_copies)
    by_room = Window.orderBy(limit / F.col("_weight"), "_unnamed", "_source")
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    levels = sizes.withColumn("_weight", weight).withColumn("_level", level)
    # The level rises while sources run full and falls after, so the highest is the one that fits.
    return levels.select("_unnamed", "_source", "source_size", F.least(limit, F.max("_level").over(all_rows) * F.col("_weight")).alias("target"))


def uniform(*keys: Column | str, seed: int) -> Column:
    """A number between 0 and 1, exclusive, that depends on the keys and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(2**52)


def cut_ranks(ranked: DataFrame, sources: list[str]) -> DataFrame:
    """For each source the ``_cut``: taking all with a rank up to it comes nearest to ``_budget`` words.

    ``ranked`` has ``_rank`` from 0 to 1, ``size`` and ``_budget``, constant in a source.
    """
    running = Window.partitionBy(*sources).orderBy("_digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left, at = ranked.withColumn("_rest", F.col("_rank") * DIGITS), None
    for _ in range(2):
        left = left.withColumn("_digit", F.floor("_rest"))
        sums = left.groupBy(*sources, "_digit").agg(F.sum("size").alias("_words"), F.first("_budget").alias("_budget"))
        crossed = sums.withColumn("_to", F.sum("_words").over(running)).where("_to >= _budget AND _to - _words < _budget")
        at = crossed.select(*sources, "_digit", (F.col("_budget") - F.col("_to") + F.col("_words")).alias("_next"))
        left = left.join(at, [*sources, "_digit"]).select(*sources, "_rank", "size", F.col("_next").alias("_budget"), ((F.col("_rest") - F.col("_digit")) * DIGITS).alias("_rest"))
    each = left.groupBy(*sources, "_rank").agg(F.sum("size").alias("_words"), F.first("_budget").alias("_budget"))
    after = F.sum("_words").over(Window.partitionBy(*sources).orderBy("_rank"))
    ends = each.select(*sources, "_rank", "_budget", "_words", after.alias("_to"))
    # The document that crosses the budget is in if that leaves the smaller gap.
    reached = ends.where("_to - _words < _budget")
    near = F.when(F.col("_to") - F.col("_budget") <= F.col("_budget") - F.col("_to") + F.col("_words"), F.col("_rank")).otherwise(F.col("_rank") - 1e-15)
    return reached.groupBy(*sources).agg(F.max_by(near, "_rank").alias("_cut"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken`` per row.

    Sources in code point order, null last, weigh ``weights`` in turn. All rows are returned; those
    left out have 0 copies. Equal rows of a ``doc_id`` are taken or left together. A null text has no
    words; such documents count as taken as often as their source's certain copies. Reruns agree.
    The random ranks are scaled by document size, which keeps every inclusion chance but lets small
    documents decide near the cut, so the words taken come close to the target.
    """
    key = [F.col("source").isNull().alias("_unnamed"), F.coalesce("source", F.lit("")).alias("_source")]
    sized = settled(docs.select("doc_id", "source", *key, n_words(F.col("text")).alias("size")))
    sources = ["_unnamed", "_source"]
    targets = source_targets(sized.groupBy(*sources).agg(F.sum("size").alias("source_size")), weights, share, max_copies)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(copies + 1e-9)
    plan = settled(targets.withColumn("_certain", certain).withColumn("_chance", F.greatest(copies - certain, F.lit(0.0))))
    u = uniform("doc_id", seed=seed)
    odds = F.log(u / (1 - u)) - F.log(F.col("_chance") / (1 - F.col("_chance")))
    pareto = odds * F.greatest("size", F.lit(1))
    rank = 0.5 + 0.5 * pareto / (1000 + F.abs(pareto))
    ranked = sized.join(plan, sources).withColumn("_rank", F.when(F.col("_chance") > 0, rank))
    open_ranks = ranked.where("_chance > 0 AND size > 0").select(*sources, "_rank", "size", (F.col("_chance") * F.col("source_size")).alias("_budget"))
    cuts = cut_ranks(open_ranks, sources)
    taken = F.col("_certain") + F.coalesce((F.col("_rank") <= F.col("_cut")) & (F.col("size") > 0), F.lit(False)).cast("long")
    return ranked.join(cuts, sources, "left").withColumn("copies", taken).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    chosen = mix(docs, **options).where("copies > 0").groupBy("doc_id", "source").agg(F.first("copies").alias("_copies"))
    same = F.expr("_d.doc_id <=> _c.doc_id AND _d.source <=> _c.source")
    repeated = docs.alias("_d").join(chosen.alias("_c"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select("_d.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and with how many words, the mix takes each document."""
    return mix(table(spark, tables_dir, "documents"))
