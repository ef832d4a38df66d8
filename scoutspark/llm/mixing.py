"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table

SMOOTHING = 0.7  #: default weights are source sizes to this power
SEED = 17
MOST_SOURCES = 100_000  #: sources whose rates every task may hold; with more, rows meet their rate in a shuffle


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    total: int | None = None,
    smoothing: float = SMOOTHING,
    seed: int = SEED,
) -> DataFrame:
    """Documents repeated so that sources have their target weights, shuffled.

    A source with share ``w`` of all weights and ``n`` documents repeats each
    ``w * total / n`` times on average.  The count inverts the Poisson
    distribution at a number hashed from id, text and seed, so a rerun gives
    the same mix.  Without ``weights`` each source weighs ``n ** smoothing``;
    a source that ``weights`` leaves out is left out of the mix.  Null is a
    source like any other, and repeated rows are repeated alike.  ``total``
    is the expected number of rows, by default that of the input.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("mix_rows"))
    if weights is None:
        counts = counts.withColumn("mix_weight", F.pow("mix_rows", F.lit(smoothing)))
    else:
        given = [(source, float(weight)) for source, weight in weights.items()]
        listed = documents.sparkSession.createDataFrame(given, "listed string, mix_weight double")
        counts = counts.join(listed, counts["source"].eqNullSafe(listed["listed"])).drop("listed")
    sums = counts.agg(
        F.sum("mix_weight").alias("mix_weights"), F.sum("mix_rows").alias("mix_total"), F.count("*").alias("sources")
    ).first()
    target = total if total is not None else documents.count() if weights else sums["mix_total"]
    scale = (target or 0) / (sums["mix_weights"] or 1)
    rates = counts.select(
        F.col("source").alias("mix_source"), (F.col("mix_weight") * scale / F.col("mix_rows")).alias("mix_rate")
    )
    if sums["sources"] <= MOST_SOURCES:
        rates = F.broadcast(rates)
    # Packed, so that the columns of a document can have any names.
    packed = documents.select(F.struct("*").alias("document"))
    chance = (F.xxhash64("document.doc_id", "document.text", F.lit(seed)).bitwiseAND(2**52 - 1) + 0.5) / 2**52
    repeated = (
        packed.join(rates, packed["document.source"].eqNullSafe(F.col("mix_source")))
        .withColumn("copies", poisson_count(chance, F.col("mix_rate")))
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64("document.doc_id", "copy", F.lit(seed), F.lit("place")))
    )
    return repeated.repartition("place").sortWithinPartitions("place").select("document.*")


def poisson_count(chance, rate):
    """Smallest count whose Poisson distribution function reaches ``chance``.

    Terms are summed from their logarithms, so that a high rate doesn't
    underflow, and up to ten standard deviations above the mean.
    """
    steps = F.sequence(F.lit(0), F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int"))
    term = F.struct(F.lit(0.0).alias("sum"), (-rate).alias("log"), F.lit(0).alias("count"))

    def add(state, step):
        below = state["sum"] + F.exp(state["log"])
        return F.struct(
            below.alias("sum"),
            (state["log"] + F.log(rate / (step + 1))).alias("log"),
            (state["count"] + F.when(below < chance, 1).otherwise(0)).alias("count"),
        )

    return F.aggregate(steps, term, add, lambda state: state["count"])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, folder, "documents"))
