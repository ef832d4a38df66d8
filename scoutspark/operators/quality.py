"""Data-quality checks and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark import config, schema
from scoutspark.functions import division_rank, parse_birth_date, parse_decimal

CHECKED_COLUMNS = config.STAT_COLUMNS + ("age", "birth_date_raw")


class MissingColumnsError(ValueError):
    """The input lacks columns every job needs."""


def require_columns(df: DataFrame, required=schema.PLAYERS_REQUIRED) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"players input lacks required columns: {missing}")


def _unreadable(column: str):
    c = F.col(column)
    if column == "birth_date_raw":
        return c.isNotNull() & parse_birth_date(c).isNull()
    value = parse_decimal(c)
    if column == "age":
        return c.isNotNull() & (value.isNull() | (F.abs(value) == F.lit(float("inf"))))
    return c.isNotNull() & value.isNull()


def validate_players_input(raw: DataFrame) -> DataFrame:
    """Null and unreadable counts per raw column, after checking that the
    required columns exist (the check fails before any job runs).  One
    aggregate over the table, unpivoted."""
    require_columns(raw)
    present = [c for c in CHECKED_COLUMNS if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in present:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(_unreadable(c)).alias(f"{c}__unreadable"))
    wide = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__unreadable").alias("unreadable"))
            for c in present
        ]
    )
    return wide.select("rows", F.explode(entries).alias("_c")).select("_c.column", "rows", "_c.nulls", "_c.unreadable")


def namesake_collisions(raw: DataFrame) -> DataFrame:
    """Names whose lines carry two or more valid external ids."""
    valid_id = F.when(F.col("player_id") >= 0, F.col("player_id"))
    return (
        raw.where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(valid_id).alias("distinct_ids"),
            F.count_distinct("club").alias("clubs"),
        )
        .where(F.col("distinct_ids") >= 2)
    )


def repeated_stat_lines(raw: DataFrame, ignore: tuple[str, ...] = ("row_id", "scraped_at")) -> DataFrame:
    """Groups of lines equal in every column but ``ignore`` (nulls equal)."""
    content = [c for c in raw.columns if c not in ignore]
    return (
        raw.groupBy(*content)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("copies"),
            (F.min("scraped_at") == F.max("scraped_at")).alias("same_time"),
        )
        .where(F.col("copies") >= 2)
        .select("first_row_id", "copies", "player", "club", "same_time")
    )


def unmapped_previous_clubs(resolved: DataFrame) -> DataFrame:
    """Previous clubs that fall through to the not-found label."""
    return (
        resolved.where(F.col("prev_division").startswith(config.NOT_FOUND_PREFIX))
        .groupBy("prev_club")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("club").alias("clubs"))
    )


def club_map_conflicts(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Clubs listed more than once in either club-division map, with the
    division of their last row (the one the maps use)."""

    def conflicts(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("club").isNotNull())
            .groupBy("club")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("division").alias("divisions"),
                F.max_by("division", "row_id").alias("winning_division"),
            )
            .where(F.col("rows") >= 2)
            .select(F.lit(source).alias("source"), "club", "rows", "divisions", "winning_division")
        )

    return conflicts(current, "current").unionByName(conflicts(previous, "previous"))


def market_scouting_reconcile(players: DataFrame, market: DataFrame) -> DataFrame:
    """Stat lines and squad rows per (player, club), each side aggregated
    before a full outer join of the two aggregates."""

    def counts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("player").isNotNull() & F.col("club").isNotNull())
            .groupBy("player", "club")
            .agg(F.count(F.lit(1)).alias(name))
        )

    joined = counts(players, "stat_lines").join(counts(market, "squad_rows"), on=["player", "club"], how="full")
    return joined.select(
        "player",
        "club",
        F.coalesce(F.col("stat_lines"), F.lit(0)).alias("stat_lines"),
        F.coalesce(F.col("squad_rows"), F.lit(0)).alias("squad_rows"),
    )


def promoted_relegated_clubs(current_map: DataFrame, previous_map: DataFrame) -> DataFrame:
    """Clubs whose division changed since last season, with the direction."""
    cur = current_map.where(F.col("division").isNotNull()).select("club", F.col("division").alias("current_division"))
    prev = previous_map.where(F.col("division").isNotNull()).select("club", F.col("division").alias("previous_division"))
    joined = prev.join(cur, on="club").where(F.col("previous_division") != F.col("current_division"))
    ranked = joined.withColumns(
        {
            "prev_rank": division_rank(F.col("previous_division")),
            "current_rank": division_rank(F.col("current_division")),
        }
    )
    movement = (
        F.when(F.col("current_rank") < F.col("prev_rank"), F.lit("up"))
        .when(F.col("current_rank") > F.col("prev_rank"), F.lit("down"))
        .otherwise(F.lit("level"))
    )
    return ranked.select("club", "previous_division", "current_division", "prev_rank", "current_rank", movement.alias("movement"))

