"""Report eligibility and club coverage for the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.functions import coverage_radius, coverage_tier
from scoutspark.operators.filters import drop_unlocated

REPORTABLE_COLUMNS = ("row_id", "player", "club", "division", "mins", "report_url")


def reportable_test(
    all_divisions=config.REPORT_ALL_DIVISIONS,
    minutes_divisions=config.REPORT_MINUTES_DIVISIONS,
    min_minutes: float = config.REPORT_MIN_MINUTES,
) -> Column:
    """True when a report can be requested for the row: every player of the
    first division list, and players with enough minutes in the second.
    The two lists are disjoint, so one predicate equals their union."""
    division = F.col("division")
    return F.coalesce(
        division.isin(list(all_divisions))
        | (division.isin(list(minutes_divisions)) & (F.col("mins") >= F.lit(min_minutes))),
        F.lit(False),
    )


def reportable_players(selection: DataFrame) -> DataFrame:
    """Selected players for whom a scouting report can be requested."""
    return selection.where(reportable_test()).select(*REPORTABLE_COLUMNS)


def club_counts(selection: DataFrame) -> DataFrame:
    """Players observed and reports available per non-null club, in one
    partial aggregate (the report count is a conditional count)."""
    return (
        selection.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(
            F.count(F.lit(1)).alias("players_observed"),
            F.count_if(reportable_test()).alias("reports_available"),
        )
    )


def club_coverage(selection: DataFrame, geo: DataFrame) -> DataFrame:
    """Per located club: players observed, reports available, coordinates and
    the map tier.  Clubs are aggregated before the join, and every located
    geo row of a club yields a row (duplicates multiply, unlocated vanish)."""
    return located_coverage(club_counts(selection), geo)


def located_coverage(counts: DataFrame, geo: DataFrame) -> DataFrame:
    """Counts per club with the coordinates and map tier of located clubs."""
    located = drop_unlocated(geo).select("club", "lat", "lon")
    joined = counts.join(located, on="club", how="inner")
    return joined.select(
        "club",
        "players_observed",
        "reports_available",
        "lat",
        "lon",
        coverage_tier(F.col("players_observed")).alias("tier"),
        coverage_radius(F.col("players_observed")).alias("radius"),
    )


def coverage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clubs whose counts differ between two coverage counts, with both and their tiers."""
    counts = ("players_observed", "reports_available")
    old = before.withColumnsRenamed(dict(zip(counts, ("players_before", "reports_before"), strict=True)))
    new = after.withColumnsRenamed(dict(zip(counts, ("players_after", "reports_after"), strict=True)))
    names = ["players_before", "players_after", "reports_before", "reports_after"]
    both = old.join(new, "club", "full").fillna(0, names)
    changed = (F.col("players_before") != F.col("players_after")) | (F.col("reports_before") != F.col("reports_after"))
    tier = lambda players: F.when(F.col(players) > 0, coverage_tier(F.col(players)))
    return both.where(changed).select(
        "club", *names, tier("players_before").alias("tier_before"), tier("players_after").alias("tier_after")
    )


def geo_coverage_gaps(players: DataFrame, geo: DataFrame) -> DataFrame:
    """Curated clubs that cannot be placed on the map, and why: ``absent``
    (no geo row with that exact name) or ``no_coordinates``."""
    counts = players.where(F.col("club").isNotNull()).groupBy("club").agg(F.count(F.lit(1)).alias("players"))
    status = geo.groupBy("club").agg(
        F.max(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("_located")
    )
    joined = counts.join(status, on="club", how="left")
    return joined.where(~F.coalesce(F.col("_located"), F.lit(False))).select(
        "club",
        "players",
        F.when(F.col("_located").isNull(), F.lit("absent")).otherwise(F.lit("no_coordinates")).alias("reason"),
    )
