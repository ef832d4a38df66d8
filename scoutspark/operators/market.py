"""Transfer-market classification: club-division maps, previous divisions,
level comparison, recruitment class and origin family."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.functions import blank, division_rank, origin_family, transfer_class, youth_side
from scoutspark.operators.dedup import best_per_key
from scoutspark.operators.filters import exclude_divisions


def lookup(
    df: DataFrame,
    probe: Column,
    dim: DataFrame,
    dim_key: str,
    values: Sequence[str],
    found: str | None = None,
) -> DataFrame:
    """Left-join ``dim`` (unique on ``dim_key``) on the ``probe`` expression.

    ``probe`` is null for rows that need no lookup.  A second join key holds
    the hash of the probe, or for those rows that of the row, so when the join
    is shuffled (a dimension too large to broadcast) they are spread over all
    tasks rather than sharing the null key's one.  (With a constant on the
    dimension's side Spark would drop the second key from the shuffle.)  A
    small dimension is broadcast by adaptive execution after its size is
    measured.  ``found`` names an optional flag column that is true when the
    probe matched.  Grouping the dimension by its key tells Spark that the key
    is unique, so an aggregate that uses none of the values skips the join.
    """
    spread_on = ["row_id"] if "row_id" in df.columns else df.columns
    spread = F.when(probe.isNull(), F.xxhash64(*spread_on)).otherwise(F.xxhash64(probe))
    unique = dim.groupBy(F.col(dim_key).alias("_lk")).agg(*[F.first(v).alias(v) for v in values])
    cols = ["_lk", F.xxhash64("_lk").alias("_ls"), *values]
    if found:
        cols.append(F.lit(True).alias(found))
    right = unique.select(*cols)
    left = df.withColumns({"_lk": probe, "_ls": spread})
    out = left.join(right, on=["_lk", "_ls"], how="left").drop("_lk", "_ls")
    if found:
        out = out.withColumn(found, F.coalesce(F.col(found), F.lit(False)))
    return out


def _winners(df: DataFrame, ordering: Column) -> DataFrame:
    return best_per_key(
        df.where(F.col("club").isNotNull()).select("club", "division", ordering.alias("_ord")),
        "club",
        [F.col("_ord")],
    ).select("club", "division")


def market_ends(market_kept: DataFrame) -> DataFrame:
    """Per non-null club, the row id and division of its first and last
    market rows (one partial aggregate)."""
    return (
        market_kept.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min_by("division", "row_id").alias("first_division"),
            F.max("row_id").alias("last_row_id"),
            F.max_by("division", "row_id").alias("last_division"),
        )
    )


def merge_market_ends(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ends over the rows of both inputs (first and last rows are extrema)."""
    both = old.unionByName(new)
    return both.groupBy("club").agg(
        F.min("first_row_id").alias("first_row_id"),
        F.min_by("first_division", "first_row_id").alias("first_division"),
        F.max("last_row_id").alias("last_row_id"),
        F.max_by("last_division", "last_row_id").alias("last_division"),
    )


def current_map_from_ends(club_division: DataFrame | None, ends: DataFrame) -> DataFrame:
    """The current division map from the club map and the market's ends.

    With a non-empty club map, each of its clubs takes the division of its
    last row (largest row_id), even a null one, and clubs it lacks take the
    division of their first market row.  With an empty club map, or none
    (None), each market club takes its last market row's division.  The
    emptiness test is a scalar subquery, so the map stays one lazy plan.
    """
    if club_division is None:
        return ends.select("club", F.col("last_division").alias("division"))
    has_map = club_division.select(F.count(F.lit(1)) > F.lit(0)).scalar()
    from_map = _winners(club_division, F.col("row_id"))
    from_market = ends.select(
        "club", F.when(has_map, F.col("first_division")).otherwise(F.col("last_division")).alias("division")
    )
    return from_map.unionByName(from_market.join(from_map, on="club", how="left_anti"))


def current_division_map(club_division: DataFrame | None, market_kept: DataFrame) -> DataFrame:
    """One current division per non-null club (see :func:`current_map_from_ends`)."""
    return current_map_from_ends(club_division, market_ends(market_kept))


def previous_division_map(club_division_prev: DataFrame | None, current_map: DataFrame) -> DataFrame:
    """One previous-season division per non-null club: the last row of the
    previous-season map.  Only where there is no such map (None, also to be
    passed for one without rows) does the current map stand in; clubs absent
    from the previous map are not filled from the current one."""
    if club_division_prev is None:
        return current_map
    return _winners(club_division_prev, F.col("row_id"))


def resolve_previous_division(market_kept: DataFrame, prev_map: DataFrame) -> DataFrame:
    """Add ``prev_division``: the division the previous club played in.

    First match wins: a null previous club is a not-found foreign club
    (written ``'None'``); the stayed/unknown sentinels stand for themselves;
    youth and reserve sides are ``Formação``; a club of the map gives its
    division (even null); anything else is a not-found foreign club.  Only
    rows reaching the map are looked up.  A supplied ``prev_division``
    column is kept unchanged.
    """
    if "prev_division" in market_kept.columns:
        return market_kept
    prev = F.col("prev_club")
    sentinel = prev.isin(config.STAYED, config.UNKNOWN)
    # Upper-cased once, in its own projection, for the ten marker tests.
    marked = market_kept.withColumn("_youth", youth_side(prev, F.upper(prev)))
    needs_map = prev.isNotNull() & ~sentinel & ~F.col("_youth")
    joined = lookup(
        marked,
        F.when(needs_map, prev),
        prev_map.select("club", F.col("division").alias("_mapped")),
        "club",
        ["_mapped"],
        found="_in_map",
    )
    not_found = F.concat(F.lit("Estrangeiro (Not Found: '"), F.coalesce(prev, F.lit("None")), F.lit("')"))
    prev_division = (
        F.when(prev.isNull(), not_found)
        .when(sentinel, prev)
        .when(F.col("_youth"), F.lit(config.YOUTH_DIVISION))
        .when(F.col("_in_map"), F.col("_mapped"))
        .otherwise(not_found)
    )
    return joined.withColumn("prev_division", prev_division).drop("_mapped", "_in_map", "_youth")


def classify_transfers(market_resolved: DataFrame, current_map: DataFrame, keep_levels: bool = False) -> DataFrame:
    """Add ``transfer_class`` and ``origin_family`` (and, on request, the
    compared levels ``current_division``, ``prev_rank``, ``current_rank``).

    A blank current division is looked up in the current map by club; only
    the level comparison uses that value.
    """
    division = F.col("division")
    flagged = market_resolved.withColumn("_blank", blank(division))
    joined = lookup(
        flagged,
        F.when(F.col("_blank"), F.col("club")),
        current_map.select("club", F.col("division").alias("_club_division")),
        "club",
        ["_club_division"],
    )
    current = F.when(F.col("_blank"), F.col("_club_division")).otherwise(division)
    out = joined.withColumns(
        {"current_division": current, "_prev_low": F.lower(F.col("prev_division"))}
    ).withColumns(
        {
            "prev_rank": division_rank(F.col("prev_division")),
            "current_rank": division_rank(F.col("current_division")),
        }
    )
    out = out.withColumns(
        {
            "transfer_class": transfer_class(
                F.col("prev_club"), F.col("prev_division"), F.col("prev_rank"), F.col("current_rank")
            ),
            "origin_family": origin_family(F.col("prev_division"), F.col("_prev_low")),
        }
    ).drop("_club_division", "_blank", "_prev_low")
    return out if keep_levels else out.drop("current_division", "prev_rank", "current_rank")


def classify_market(
    market: DataFrame,
    current_map: DataFrame,
    prev_map: DataFrame,
    excluded: Sequence[str] = config.MARKET_EXCLUDED_DIVISIONS,
) -> DataFrame:
    """Classify squad rows against given current and previous-season maps."""
    kept = exclude_divisions(market, excluded)
    classified = classify_transfers(resolve_previous_division(kept, prev_map), current_map)
    added = [c for c in ("prev_division", "transfer_class", "origin_family") if c not in market.columns]
    return classified.select(*market.columns, *added)


def prepare_market(
    market: DataFrame,
    club_division: DataFrame | None,
    club_division_prev: DataFrame | None,
    excluded: Sequence[str] = config.MARKET_EXCLUDED_DIVISIONS,
) -> DataFrame:
    """Classify every squad member: previous division, recruitment class and
    origin family.  Rows of the excluded divisions are dropped; nothing else
    is cleaned or deduplicated."""
    current = current_division_map(club_division, exclude_divisions(market, excluded))
    prev_map = previous_division_map(club_division_prev, current)
    return classify_market(market, current, prev_map, excluded)
