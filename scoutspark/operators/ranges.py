"""Ranges that shares of small groups can be trusted to."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERED = 0.95  #: part of all redraws whose share lies within a range


def redrawn_counts(rows: int, of: int, covered: float = COVERED) -> tuple[int, int]:
    """Range of a category's count when its group is drawn anew.

    ``of`` rows are drawn with replacement from a group of ``of`` rows, of which
    ``rows`` belong to the category, so the count is binomial.  Counts farther
    than ten standard deviations from the mean don't matter.
    """
    if rows in (0, of):
        return rows, rows
    share = rows / of
    reach = math.ceil(10 * math.sqrt(of * share * (1 - share))) + 10
    first = max(0, rows - reach)
    counts = np.arange(first, min(of, rows + reach) + 1)
    # Each chance follows from the one before it; logarithms keep them in range.
    ratios = np.log(of - counts[:-1]) - np.log(counts[1:]) + math.log(rows) - math.log(of - rows)
    chances = np.exp(np.cumsum(np.concatenate([[0.0], ratios])) - np.cumsum(ratios).max(initial=0.0))
    below = np.cumsum(chances) / chances.sum()
    tail = (1 - covered) / 2
    return first + int(np.searchsorted(below, tail)), first + int(np.searchsorted(below, 1 - tail))


def with_ranges(counts: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` percentages to a table of ``rows`` out of ``squad_rows``."""

    def ranges(frames):
        for frame in frames:
            found = [redrawn_counts(rows, of) for rows, of in zip(frame["rows"], frame["squad_rows"], strict=True)]
            low, high = np.array(found, dtype=float).reshape(-1, 2).T
            of = frame["squad_rows"].to_numpy()
            yield pd.DataFrame({"rows": frame["rows"], "squad_rows": of, "low": 100 * low / of, "high": 100 * high / of})

    # Many squads share their counts, and each pair is worked out once.
    pairs = counts.select("rows", "squad_rows").distinct()
    known = pairs.mapInPandas(ranges, "rows long, squad_rows long, low double, high double")
    return counts.join(known, ["rows", "squad_rows"])


def club_origin_ranges(club_counts: DataFrame, league_shares: DataFrame) -> DataFrame:
    """Per club, its recruitment shares with a range, beside its league's share.

    ``club_counts`` has the club's ``rows`` per breakdown and category, out of
    ``squad_rows``; ``league_shares`` has the league's ``pct`` of the same.  A
    category that the league lacks has 0 there, and null if it lacks the breakdown.
    """
    keys = ["club", "breakdown"]
    league = league_shares.select(*keys, "category", F.col("pct").alias("league_pct"))
    present = league.select(*keys).distinct().withColumn("has_league", F.lit(True))
    ranged = with_ranges(club_counts).withColumn("pct", 100.0 * F.col("rows") / F.col("squad_rows"))
    beside = ranged.join(league, [*keys, "category"], "left").join(present, keys, "left")
    league_pct = F.when(F.col("has_league"), F.coalesce("league_pct", F.lit(0.0)))
    return beside.select(*keys, "category", "squad_rows", "pct", "low", "high", league_pct.alias("league_pct"))
