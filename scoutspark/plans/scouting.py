"""From raw stat lines to the curated players table and the scouting
selection that every ranking and the coverage map start from."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark import config, schema
from scoutspark.functions import league_category, player_label
from scoutspark.operators import cleaning, coverage, dedup, facets, filters, rankings, summaries
from scoutspark.sources.season_files import read_player_exports
from scoutspark.sources.versioned import publish


# Raw columns the curated table is built from.
CURATION_INPUT_COLUMNS = (
    "row_id", "player_id", "player", "club", "division", "field_position", "age", "birth_date_raw",
    *config.STAT_COLUMNS, "prev_club", "transfer_type", "international", "top_academy",
)


# Stats the dedup order needs before the shuffle; the rest are read after it.
ORDERING_STATS = ("games", "mins")


def clean_stat_lines(raw: DataFrame) -> DataFrame:
    """Raw lines (only the columns curation uses) with the stats as numbers."""
    return cleaning.coerce_stats(raw.select(*[c for c in CURATION_INPUT_COLUMNS if c in raw.columns]))


def curate_winners(lines: DataFrame, settings: config.CurationSettings = config.CurationSettings()) -> DataFrame:
    """Deduplicated lines with every stat read, age, minutes per goal and
    links (everything but the club-dependent share of playing time).

    ``lines`` needs numeric games and minutes; other stats may still be
    text.  Only the two ordering stats are parsed before the shuffle, so
    the losing lines are never parsed further and the remaining per-row work
    runs on the (fewer) winners, spread over the shuffle's partitions.
    """
    winners = dedup.dedupe_players(lines, key=settings.dedup_key)
    enriched = cleaning.coerce_stats(winners)
    enriched = cleaning.minutes_per_goal(enriched)
    enriched = cleaning.resolve_age(enriched, settings.as_of)
    return cleaning.add_links(enriched, settings.links)


def ordering_ready(raw: DataFrame) -> DataFrame:
    """Raw lines with the curation columns and only games and minutes read."""
    lines = raw.select(*[c for c in CURATION_INPUT_COLUMNS if c in raw.columns])
    return cleaning.coerce_stats(lines, ORDERING_STATS)


def prepare_players(raw: DataFrame, settings: config.CurationSettings = config.CurationSettings()) -> DataFrame:
    """Clean, enrich and deduplicate raw stat lines: one row per player name.

    Plan: games and minutes are parsed on every line; the club maximum of
    games is a partial aggregate over all lines (before dedup, as the share
    of playing time is defined over every line of the club); dedup is a
    ``max_by`` aggregate by name; the other stats, age, rates and links are
    computed on the winners only; the club maximum joins the (smaller)
    deduplicated side.
    """
    lines = ordering_ready(raw)
    club_max = cleaning.club_max_games(lines.select("club", "games"))
    enriched = cleaning.team_time_share(curate_winners(lines, settings), club_max)
    return enriched.select(*schema.CURATED_COLUMNS)


def with_selection_keys(players: DataFrame) -> DataFrame:
    """Curated players with the label and league-category filter keys."""
    return players.withColumns(
        {
            "player_label": player_label(F.col("player"), F.col("club")),
            "league_category": league_category(F.col("division")),
        }
    )


def scouting_selection(players: DataFrame, filters_: config.ScoutingFilters = config.ScoutingFilters()) -> DataFrame:
    """Curated players with the label and league-category keys, filtered.

    The filters run in the sidebar's order (label, category, division, club,
    position, age range, minimum games); Catalyst merges them into one
    predicate.
    """
    df = with_selection_keys(players)
    df = filters.filter_in(
        df,
        {
            "player_label": filters_.labels,
            "league_category": filters_.categories,
            "division": filters_.divisions,
            "club": filters_.clubs,
            "field_position": filters_.positions,
        },
    )
    df = filters.filter_age_range(df, filters_.age_range)
    return filters.filter_min(df, "games", filters_.min_games)


def scorer_labels(players: DataFrame) -> DataFrame:
    """Distinct labels of curated players with a goal."""
    return with_selection_keys(players).where("goals >= 1").select("player_label").distinct()


def filter_option_counts(players: DataFrame, filters_: config.ScoutingFilters, clubs: DataFrame) -> DataFrame:
    """Options of the category, division, club and position filters, with the
    players each would give under the other filters; only scorers count, and
    ``clubs`` are the chosen ones."""
    others = replace(filters_, categories=(), divisions=(), clubs=(), positions=())
    rows = scouting_selection(players, others).join(scorer_labels(players), "player_label", "left_semi")
    rows = rows.join(F.broadcast(clubs.select("club").withColumn("_chosen", F.lit(True))), "club", "left")
    return facets.option_counts(rows, {
        "league_category": F.col("league_category").isin(*filters_.categories),
        "division": F.col("division").isin(*filters_.divisions),
        "club": F.col("_chosen"),
        "field_position": F.col("field_position").isin(*filters_.positions),
    })


def players_from_exports(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """Curated players from season exports, given as pairs of path and format."""
    return prepare_players(read_player_exports(spark, files))


SCOUTING_REPORTS = (
    "headline_kpis", "top_scorers", "scoring_efficiency", "squad_listing", "young_top_minutes",
    "young_top_goals", "club_coverage",
)


def scouting_reports(selection: DataFrame, geo: DataFrame) -> dict[str, DataFrame]:
    """The scouting entry point's reports over one selection."""
    return {
        "headline_kpis": summaries.headline_kpis(selection),
        "top_scorers": rankings.top_scorers(selection),
        "scoring_efficiency": rankings.scoring_efficiency(selection),
        "squad_listing": rankings.squad_listing(selection),
        "young_top_minutes": rankings.young_top_minutes(selection),
        "young_top_goals": rankings.young_top_goals(selection),
        "club_coverage": coverage.club_coverage(selection, geo),
    }


def export_scouting_reports(
    spark: SparkSession,
    raw: DataFrame,
    geo: DataFrame,
    root: str,
    filters_: config.ScoutingFilters = config.ScoutingFilters(),
) -> DataFrame:
    """Curate once, then write every scouting report in full to its own
    folder under ``root``; returns the rows written per report."""
    snapshot_path = publish(prepare_players(raw), posixpath.join(root, "curated_players"))
    snapshot = spark.read.schema(schema.CURATED_PLAYERS).parquet(snapshot_path)
    selection = scouting_selection(snapshot, filters_)
    return write_reports(spark, scouting_reports(selection, geo), root)


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish each report under ``root/<name>``; (report, rows written)."""
    written = []
    for name, df in reports.items():
        path = publish(df, posixpath.join(root, name))
        written.append((name, spark.read.schema(df.schema).parquet(path).count()))
    return spark.createDataFrame(written, "report STRING, rows BIGINT")
