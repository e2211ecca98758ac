"""Mix document sources to target weights by systematic sampling, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm.shared import numbered

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Each source's size and its target in the mix.

    Sources in code-point order, null last, take the weights in turn.  A target is the weight times one
    common level, or `most` times the source's size where that is less; the level is the one at which the
    targets add up to `share` of all sizes.  Over sources in the order in which they reach their limit,
    the level that the rest would need rises while sources are full and falls after, so it is the maximum.
    """
    everything = Window.partitionBy()
    order = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    fill = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight)
        .withColumn("target", F.least(F.col("_limit"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    `sized` has doc_id, source, size (a count that is never null) and any other columns.  Adds
    source_size, target (of its source) and copies.  Inside a source, documents stand by falling size;
    each has target / source_size expected copies, whose running sum starts at one random offset, and
    a document is taken once for each whole number that the sum passes.  So the sizes taken differ from
    the target by no more than about the source's largest document, and no document is taken more than
    `most` times, rounded up.  Every row counts on its own, also one that repeats a doc_id.  Sources
    without any words have target 0.  The same input gives the same mix.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 32)) / F.lit(float(1 << 32))
    facts = source_targets(sized, weights, share, most).withColumn("_rate", rate).withColumn("_offset", offset)
    placed = numbered(sized, ["source"], ["doc_id"], "_rank", along=-F.col("size"), facts=facts)
    passed = F.floor((F.col("_rank") + 1) * F.col("_rate") + F.col("_offset")) - F.floor(F.col("_rank") * F.col("_rate") + F.col("_offset"))
    return placed.withColumn("copies", passed.cast("int")).drop("_rank", "_rate", "_offset")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row of `docs` as often as `mix_sources` takes it."""
    mixed = mix_sources(docs.withColumn("size", word_count()), **options)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).where("copies > 0").select(*docs.columns)
