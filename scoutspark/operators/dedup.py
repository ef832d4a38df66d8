"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, key: str | Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """One row per key value: the row with the largest ``ordering`` values,
    compared in turn (negate a numeric column to prefer small values).

    ``ordering`` must be unique per row for a deterministic winner.  This is
    a first-row-per-key window, which Spark plans as a ``WindowGroupLimit``
    on both sides of the shuffle: each task keeps one row per key before
    shuffling, so a key holding a third of the table sends one row per task,
    not a third of the table.  Null keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in ordering])
    return df.withColumn("_best", F.row_number().over(w)).where(F.col("_best") == 1).drop("_best")


def dedupe_players(df: DataFrame, key: str = "player") -> DataFrame:
    """Keep the stat line with most games, then most minutes, then the
    smallest row_id, per player name (names compared exactly)."""
    return best_per_key(df, key, [F.col("games"), F.col("mins"), -F.col("row_id")])
