"""Scouting rankings over the selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.operators import filters
from scoutspark.operators.ordering import paginate, ranked_report, top_n_per_group

TOP_SCORERS_COLUMNS = (
    "position", "row_id", "player", "club", "division", "age", "field_position", "games",
    "goals", "mins_per_goal", "profile_url", "report_url",
)
SCORING_EFFICIENCY_COLUMNS = (
    "position", "row_id", "player", "club", "division", "age", "field_position", "games",
    "mins", "goals", "mins_per_goal", "profile_url", "report_url",
)
SQUAD_LISTING_COLUMNS = (
    "position", "row_id", "player", "club", "division", "age", "games", "mins", "goals",
    "starts", "sub_apps", "mins_per_goal", "prev_club", "transfer_type", "profile_url",
    "report_url",
)
YOUNG_TOP_MINUTES_COLUMNS = (
    "division", "rank", "row_id", "player", "club", "age", "field_position", "games", "mins",
    "team_time_pct", "profile_url", "report_url",
)
YOUNG_TOP_GOALS_COLUMNS = (
    "division", "rank", "row_id", "player", "club", "age", "field_position", "games", "goals",
    "mins_per_goal", "profile_url", "report_url",
)
TOP_SCORERS_PER_DIVISION_COLUMNS = (
    "division", "rank", "row_id", "player", "club", "age", "goals", "games", "mins", "mins_per_goal",
)
YOUTH_LEADERS_COLUMNS = ("league_category", "rank", "row_id", "player", "club", "division", "age", "mins")
PAGE_COLUMNS = ("position", "row_id", "player", "club", "goals", "remaining")


def goals_order():
    """Goals, highest first, then source order."""
    return (F.col("goals").desc(), F.col("row_id").asc())


def minutes_leader_order():
    """Minutes, then games, both highest first, then source order."""
    return (F.col("mins").desc(), F.col("games").desc(), F.col("row_id").asc())


def goals_leader_order():
    """Goals, games and minutes, all highest first, then source order."""
    return (F.col("goals").desc(), F.col("games").desc(), F.col("mins").desc(), F.col("row_id").asc())


def top_scorers(selection: DataFrame) -> DataFrame:
    """Every selected player by goals, highest first, with a gap-free position."""
    return ranked_report(selection, goals_order(), TOP_SCORERS_COLUMNS)


def scoring_efficiency(selection: DataFrame, min_goals: float = 2.0) -> DataFrame:
    """Players with at least ``min_goals`` goals by rounded minutes per goal."""
    scorers = filters.filter_min(selection, "goals", min_goals)
    order = (F.col("mins_per_goal").asc(), F.col("row_id").asc())
    return ranked_report(scorers, order, SCORING_EFFICIENCY_COLUMNS)


def squad_listing(selection: DataFrame) -> DataFrame:
    """Every selected player with the full stat line, most games first."""
    order = (F.col("games").desc(), F.col("mins").desc(), F.col("row_id").asc())
    return ranked_report(selection, order, SQUAD_LISTING_COLUMNS)


def young_top_minutes(selection: DataFrame, n: int = config.DEFAULT_TOP_N, age_limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Per division, the ``n`` under-age players with the most minutes."""
    young = filters.filter_under_age(selection, age_limit).where(F.col("division").isNotNull())
    return top_n_per_group(young, ["division"], minutes_leader_order(), n).select(*YOUNG_TOP_MINUTES_COLUMNS)


def young_top_goals(selection: DataFrame, n: int = config.DEFAULT_TOP_N, age_limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Per division, the ``n`` under-age players with the most goals."""
    young = filters.filter_under_age(selection, age_limit).where(F.col("division").isNotNull())
    return top_n_per_group(young, ["division"], goals_leader_order(), n).select(*YOUNG_TOP_GOALS_COLUMNS)


def top_scorers_per_division(selection: DataFrame, n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """Per division, the ``n`` players of any age with the most goals."""
    rows = selection.where(F.col("division").isNotNull())
    return top_n_per_group(rows, ["division"], goals_leader_order(), n).select(*TOP_SCORERS_PER_DIVISION_COLUMNS)


def youth_leaders_by_category(selection: DataFrame, n: int = config.DEFAULT_TOP_N, age_limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Per league category, the ``n`` under-age players with the most minutes."""
    young = filters.filter_under_age(selection, age_limit)
    return top_n_per_group(young, ["league_category"], minutes_leader_order(), n).select(*YOUTH_LEADERS_COLUMNS)


def paginate_ranking(selection: DataFrame, pages: int = 1, size: int = 50) -> DataFrame:
    """The first page of the top-scorer ranking and the rows left after it."""
    return paginate(selection, goals_order(), pages, size).select(*PAGE_COLUMNS)
