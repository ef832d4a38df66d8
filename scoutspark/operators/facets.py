"""Distinct values offered by the filters, with their display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.operators.ordering import with_positions

FACET_COLUMNS = ("facet", "value", "ordinal")
#: Facets that are not named like their column.
FACET_NAMES = {"league_category": "category", "field_position": "position"}


def _facet_values(df: DataFrame, facets: dict[str, object]) -> DataFrame:
    """Rows of (facet, value) for every row and facet; null values dropped."""
    entries = F.array(*[F.struct(F.lit(name).alias("facet"), expr.alias("value")) for name, expr in facets.items()])
    return df.select(F.explode(entries).alias("_f")).select("_f.facet", "_f.value").where(F.col("value").isNotNull())


def _active(column: str, values) -> object:
    return F.col(column).isin(list(values)) if values else None


def scouting_facets(players: DataFrame, filters: config.ScoutingFilters = config.ScoutingFilters()) -> DataFrame:
    """Labels, divisions, clubs and positions offered by the scouting filters.

    ``players`` carries ``player_label`` and ``league_category``.  Each list
    sees only the filters before it in the sidebar (label, category,
    division, club); the minimum of games does not apply.  Labels, divisions
    and clubs are ordered by code point; positions by their first appearance
    in the listing order (games, then minutes, both descending, then
    row_id).  Distinct values come from one partial aggregate; ordinals from
    a range-partitioned sort.
    """
    gates = [
        _active("player_label", filters.labels),
        _active("league_category", filters.categories),
        _active("division", filters.divisions),
        _active("club", filters.clubs),
    ]

    def seen_after(count: int, value):
        test = None
        for gate in gates[:count]:
            if gate is not None:
                test = gate if test is None else (test & gate)
        return value if test is None else F.when(F.coalesce(test, F.lit(False)), value)

    facets = {
        "label": seen_after(0, F.col("player_label")),
        "division": seen_after(2, F.col("division")),
        "club": seen_after(3, F.col("club")),
        "position": seen_after(4, F.col("field_position")),
    }
    first_seen = F.struct(-F.col("games"), -F.col("mins"), F.col("row_id"))
    entries = F.array(*[F.struct(F.lit(name).alias("facet"), expr.alias("value")) for name, expr in facets.items()])
    exploded = players.select(first_seen.alias("_seen"), F.explode(entries).alias("_f")).where(
        F.col("_f.value").isNotNull()
    )
    distinct = exploded.groupBy(F.col("_f.facet").alias("facet"), F.col("_f.value").alias("value")).agg(
        F.min("_seen").alias("_seen")
    )
    keyed = distinct.withColumn("_seen", F.when(F.col("facet") == "position", F.col("_seen")))
    ranked = with_positions(keyed, [F.col("_seen").asc_nulls_first(), F.col("value").asc()], name="ordinal", group=["facet"])
    return ranked.select("facet", "value", F.col("ordinal").cast("int").alias("ordinal"))


def market_facets(market: DataFrame, filters: config.MarketFilters = config.MarketFilters()) -> DataFrame:
    """Divisions, clubs (within the chosen divisions), origin families and
    academies other than ``Não`` offered by the market filters."""
    club_value = F.col("club")
    if filters.divisions:
        club_value = F.when(F.col("division").isin(list(filters.divisions)), F.col("club"))
    facets = {"division": F.col("division"), "club": club_value, "origin_family": F.col("origin_family")}
    if "top_academy" in market.columns:
        facets["academy"] = F.when(F.col("top_academy") != F.lit(config.NOT_ANSWERED), F.col("top_academy"))
    distinct = _facet_values(market, facets).distinct()
    ranked = with_positions(distinct, [F.col("value").asc()], name="ordinal", group=["facet"])
    return ranked.select("facet", "value", F.col("ordinal").cast("int").alias("ordinal"))


def option_counts(players: DataFrame, chosen: dict[str, Column]) -> DataFrame:
    """For every option of each facet, the players it would give.

    ``players`` have passed all filters without a facet; ``chosen`` holds, by
    facet column, whether a row's value is among those the facet's own filter
    selects.  A row counts for a facet if it passes the filters of all others,
    so it is counted in every facet, in the one whose filter it fails, or not at
    all.  One pass serves all facets.
    """
    passed = {column: F.coalesce(test, F.lit(False)) for column, test in chosen.items()}
    failed = sum((F.when(test, 0).otherwise(1) for test in passed.values()), F.lit(0))
    entries = F.array(*[
        F.when((failed == 0) | ((failed == 1) & ~test), F.struct(
            F.lit(FACET_NAMES.get(column, column)).alias("facet"), F.col(column).alias("value"), test.alias("chosen")
        ))
        for column, test in passed.items()
    ])
    options = players.select(F.explode(entries).alias("option")).where("option.value is not null").select("option.*")
    return options.groupBy("facet", "value").agg(F.count("*").alias("players"), F.max("chosen").alias("chosen"))
