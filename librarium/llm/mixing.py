"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librarium.llm.storage import broadcast_if_small
from librarium.session import materialize

WORD = r"[^\x20\x09-\x0D]++"
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """The document's slice of the hash range, 0 to ``SLICES - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(SLICES)).cast("int")


def source_rates(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
                 seed: int = 17) -> DataFrame:
    """One row per source: ``source, source_size, target, repeats, below``.

    ``sizes`` has ``doc_id, source, size``.  Sources in code point order, null
    last, take the weights in turn and share the total size; no target exceeds
    ``max_repeats`` times its source, and what that leaves over goes to the
    others by weight.  Every document is taken ``repeats`` times, and once more
    if its hash slice lies below ``below``: the slices below hold the fraction
    of the source's words that is still missing, so a source with few
    documents comes near its target too.
    """
    slices = materialize(sizes.groupBy("source", _draw(seed).alias("slice")).agg(F.sum("size").alias("words")))
    # From here on there is one row per source, so the unpartitioned windows stay small.
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # If the sources before this one are full, a unit of weight gets this level; the true level is the highest.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight").over(onward)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    sources = sources.withColumn("level", level).withColumn("target", target)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    repeats = F.floor(rate + 1e-9)
    sources = materialize(sources.select("source", "source_size", "target", repeats.alias("repeats"),
                                         (F.greatest(rate - repeats, F.lit(0.0)) * F.col("source_size")).alias("rest")))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    filled = slices.withColumn("up_to", up_to).join(broadcast_if_small(sources.withColumnRenamed("source", "of")),
                                                    F.col("source").eqNullSafe(F.col("of")))
    # A slice counts if taking it brings the sum nearer to what is missing.
    cut = filled.filter(F.col("up_to") - F.col("words") / 2 < F.col("rest")).groupBy("source").agg(
        (F.max("slice") + 1).alias("below")).withColumnRenamed("source", "of")
    return materialize(sources.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("below", F.lit(0)).alias("below")))


def take_counts(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``_mix`` holding its source's rates and ``copies``, how often to take it."""
    rates = broadcast_if_small(rates.select(F.struct(*rates.columns).alias("_mix")))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_mix.source")))
    copies = F.col("_mix.repeats") + (_draw(seed) < F.col("_mix.below")).cast("int")
    return joined.withColumn("_mix", F.col("_mix").withField("copies", copies))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, stored, so the texts are read once."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """``docs`` with every document repeated as its source's target asks; the columns stay as they are.

    Null sources form one source.  Null texts have size 0; rows with a null
    ``doc_id`` share one draw.  An empty table gives an empty table.
    """
    rates = source_rates(document_sizes(docs), weights, max_repeats, seed)
    taken = take_counts(docs, rates, seed).filter("_mix.copies > 0")
    return taken.withColumn("_mix", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))).drop("_mix")
