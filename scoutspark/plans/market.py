"""From squad lists and club maps to the classified market and its reports."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutspark import config, schema
from scoutspark.operators import cohorts, market as market_ops
from scoutspark.operators.market_lists import transfer_highlights, transfer_list
from scoutspark.plans.scouting import write_reports
from scoutspark.sources.season_files import read_squad_exports
from scoutspark.sources.tables import load_first_available
from scoutspark.sources.versioned import publish


def classified_market(
    market: DataFrame, club_division: DataFrame | None, club_division_prev: DataFrame | None
) -> DataFrame:
    """Every squad member with previous division, class and origin family."""
    return market_ops.prepare_market(market, club_division, club_division_prev)


def market_from_exports(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """Classified squad lists from exports (pairs of path and format) that came
    without the club maps of either season."""
    return classified_market(read_squad_exports(spark, files), None, None)


def market_reports(classified: DataFrame, filters: config.MarketFilters = config.MarketFilters()) -> dict[str, DataFrame]:
    """The market entry point's three reports over one classified snapshot."""
    selection = cohorts.market_selection(classified, filters)
    return {
        "origin_benchmark": cohorts.origin_benchmark(classified, filters),
        "transfer_list": transfer_list(selection),
        "transfer_highlights": transfer_highlights(selection),
    }


FALLBACK_COLUMNS = (
    "row_id", "player", "club", "division", "prev_club", "transfer_type", "international",
    "top_academy", "profile_url", "age",
)


def load_market(
    spark: SparkSession, sources: Sequence[str], fallback: Callable[[], DataFrame]
) -> DataFrame:
    """The first usable squad source, unchanged (no cleaning, dedup or
    filters).  Only when none exists, can be read and has rows does the
    market fall back to the selected scouting players, provided they carry
    previous clubs; otherwise the result is an empty squad table."""
    market = load_first_available(spark, sources, schema.MARKET)
    if not market.isEmpty():
        return market
    selection = fallback()
    if "prev_club" not in selection.columns:
        return market
    return selection.select(*FALLBACK_COLUMNS)


def export_market_reports(
    spark: SparkSession,
    market: DataFrame,
    club_division: DataFrame | None,
    club_division_prev: DataFrame | None,
    root: str,
    filters: config.MarketFilters = config.MarketFilters(),
) -> DataFrame:
    """Classify once, then write the benchmark, transfer list and highlights
    in full, each to its own folder; returns the rows written per report."""
    snapshot_path = publish(classified_market(market, club_division, club_division_prev), posixpath.join(root, "classified_market"))
    snapshot = spark.read.schema(schema.MARKET_CLASSIFIED).parquet(snapshot_path)
    return write_reports(spark, market_reports(snapshot, filters), root)
