"""Declared schemas of the input tables and the curated outputs.

Inputs are read with these schemas rather than inferred ones, so a file that
lacks an optional column still yields the full, typed table, and a file with
a wrongly typed column fails fast instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, T = StringType(), LongType(), DoubleType(), IntegerType(), TimestampType()

RAW_PLAYERS = _schema(
    ("row_id", L), ("player_id", L), ("player", S), ("club", S), ("club_id", L),
    ("division", S), ("field_position", S), ("age", S), ("birth_date_raw", S),
    ("games", S), ("mins", S), ("goals", S), ("starts", S), ("sub_apps", S),
    ("yellows", S), ("second_yellows", S), ("reds", S), ("prev_club", S),
    ("transfer_type", S), ("international", S), ("top_academy", S), ("scraped_at", T),
)
PLAYERS_REQUIRED = ("player", "club", "division", "field_position", "games", "mins", "goals")

MARKET = _schema(
    ("row_id", L), ("player", S), ("club", S), ("division", S), ("prev_club", S),
    ("age", I), ("transfer_type", S), ("international", S), ("top_academy", S),
    ("profile_url", S), ("scraped_at", T),
)

CLUB_DIVISION = _schema(("row_id", L), ("club", S), ("division", S))
CLUB_GEO = _schema(("club", S), ("lat", D), ("lon", D))

CURATED_PLAYERS = _schema(
    ("row_id", L), ("player_id", L), ("player", S), ("club", S), ("division", S),
    ("field_position", S), ("age", I), ("games", D), ("mins", D), ("goals", D),
    ("starts", D), ("sub_apps", D), ("yellows", D), ("second_yellows", D), ("reds", D),
    ("mins_per_goal", D), ("team_time_pct", D), ("prev_club", S), ("transfer_type", S),
    ("international", S), ("top_academy", S), ("profile_url", S), ("report_url", S),
)
CURATED_COLUMNS = tuple(CURATED_PLAYERS.fieldNames())

MARKET_CLASSIFIED = StructType(
    MARKET.fields
    + [StructField("prev_division", S), StructField("transfer_class", S), StructField("origin_family", S)]
)
MARKET_CLASSIFIED_COLUMNS = tuple(MARKET_CLASSIFIED.fieldNames())

SCOUTING_SELECTION_COLUMNS = CURATED_COLUMNS + ("player_label", "league_category")

COVERAGE = _schema(
    ("club", S), ("players_observed", L), ("reports_available", L), ("lat", D), ("lon", D),
    ("tier", S), ("radius", I),
)

__all__ = [
    "RAW_PLAYERS", "PLAYERS_REQUIRED", "MARKET", "CLUB_DIVISION", "CLUB_GEO",
    "CURATED_PLAYERS", "CURATED_COLUMNS", "MARKET_CLASSIFIED", "MARKET_CLASSIFIED_COLUMNS",
    "SCOUTING_SELECTION_COLUMNS", "COVERAGE", "BooleanType", "DateType",
]
