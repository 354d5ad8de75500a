"""Mixing sources to target weights by Poisson replication.

A document of a source whose share is to be multiplied by r is written out
Poisson(r) times.  The count comes from inverting the Poisson distribution at a
number hashed from the seed and the document's key, so it needs no random state,
is the same on a retry, and doesn't depend on how the table is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.tables import stored

# Poisson(r) is drawn as a sum of independent parts with means up to this one.
_MEAN_PART = 32.0
# Terms beyond the mean after which the remaining probability is below double precision.
_TAIL = 90


def uniform(*key: Column) -> Column:
    """A number in [0, 1) hashed from ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float) -> DataFrame:
    """``source`` and its mean number of copies, such that the expected total size stays the same.

    Sizes are characters.  ``weights`` are target shares by source; a source not
    named gets none.  Without them, shares are the present ones raised to
    ``temperature`` (1 keeps the mixture, 0 makes all sources equal).  Null is a
    source of its own.  Sources without characters keep one copy of each row.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(float(temperature)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        share = F.coalesce(given[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    sizes = sizes.withColumn("share", F.when(F.col("size") > 0, share).otherwise(0.0))
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("share").alias("all_shares"))
    return sizes.join(F.broadcast(totals)).select(
        "source", F.when(F.col("size") > 0, F.col("share") / F.col("all_shares") * F.col("all_size")
                         / F.col("size")).otherwise(1.0).alias("rate"))


def _distribution(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.ceil(mean).cast("int") + _TAIL), start, step, lambda s: s["sums"])


def mix_sources(docs: DataFrame, key: str = "doc_id", weights: dict[str, float] | None = None,
                temperature: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in a globally shuffled order.

    Adds ``copy`` (from 1), in place of a column of that name.  Null texts count as empty;
    rows that share a key are repeated alike.  The order is that of a hash: rows go to
    partitions by one part of it and are sorted by the rest, so any stretch of the
    output mixes all sources.
    """
    rates = repetition_rates(docs, weights, temperature)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / _MEAN_PART).cast("int"))
    rates = rates.withColumn("parts", parts).withColumn("sums", _distribution(F.col("rate") / F.col("parts")))
    # Written first, so that the planner knows the size and needn't shuffle the documents to join them.
    rates = stored(rates, "rates")
    # The whole row travels as one value, so that its columns can have any name.
    rows = docs.select(F.col(key).alias("key"), F.col("source").alias("from"), F.struct(*docs.columns).alias("row"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda total, part: total + F.size(F.filter("sums", lambda p: p <= uniform(F.lit(seed), F.col("key"), part))))
    repeated = (rows.join(rates, F.col("from").eqNullSafe(F.col("source")))
                .withColumn("copies", F.when(F.col("rate") > 0, drawn).otherwise(0)).where("copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    place = F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("copy"))
    return (repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy"))
