"""Approximate and frequency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_players_per_division(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per division: exact row count and a sketch estimate of distinct
    external ids.  The sketch merges partial states, so no id list moves."""
    return (
        raw.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("player_id", rsd).cast("double").alias("distinct_players"),
        )
    )


def approx_minutes_quantiles(players: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per division: rows and approximate median and 90th percentile of
    minutes from a mergeable quantile sketch."""
    q = F.percentile_approx("mins", [0.5, 0.9], accuracy)
    return (
        players.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("division", "rows", F.col("_q")[0].alias("median_mins"), F.col("_q")[1].alias("p90_mins"))
    )


def frequent_previous_clubs(market: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Previous clubs holding at least ``min_share`` percent of all rows.

    Counts per value are a partial aggregate (a hot value costs one row per
    task); the total is a scalar subquery.  The counts are exact, which is
    within any estimate tolerance.
    """
    total = market.select(F.count(F.lit(1))).scalar()
    counts = (
        market.where(F.col("prev_club").isNotNull())
        .groupBy("prev_club")
        .agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    )
    shared = counts.withColumn("share", F.lit(100.0) * F.col("est_rows") / total)
    return shared.where(F.col("share") >= F.lit(min_share))
