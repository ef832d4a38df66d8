"""Headline figures and per-group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.functions import division_rank, league_category, origin_family
from scoutspark.operators.coverage import reportable_test
from scoutspark.operators.ordering import top_n_per_group


def headline_kpis(selection: DataFrame) -> DataFrame:
    """Players, top goals, mean known age and total goals (0 when empty)."""
    return selection.agg(
        F.count(F.lit(1)).alias("players"),
        F.max("goals").alias("max_goals"),
        F.avg("age").alias("mean_age"),
        F.coalesce(F.sum("goals"), F.lit(0.0)).alias("total_goals"),
    )


def age_bounds(selection: DataFrame) -> DataFrame:
    """Count, minimum and maximum of known ages (bounds of the age filter)."""
    return selection.agg(
        F.count("age").alias("known_ages"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def division_summary(players: DataFrame, age_limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Per division: players, goal and minute totals, mean age, under-age
    and reportable counts."""
    return (
        players.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("goals").alias("total_goals"),
            F.sum("mins").alias("total_mins"),
            F.avg("age").alias("mean_age"),
            F.count_if(F.col("age") < F.lit(age_limit)).alias("under_23"),
            F.count_if(reportable_test()).alias("reportable"),
        )
    )


def club_squad_summary(players: DataFrame) -> DataFrame:
    """Per club: players, most games, minute and goal totals and the mean
    share of playing time."""
    return (
        players.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.max("games").alias("max_games"),
            F.sum("mins").alias("total_mins"),
            F.sum("goals").alias("total_goals"),
            F.avg("team_time_pct").alias("mean_team_time_pct"),
        )
    )


def division_categories(players: DataFrame) -> DataFrame:
    """Each distinct division value (null as one) with its league category
    and how many rows carry it.  The category is computed after grouping."""
    counts = players.groupBy("division").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("division", league_category(F.col("division")).alias("league_category"), "rows")


def division_ranks(*division_sources: DataFrame) -> DataFrame:
    """Strength rank of every distinct division value of the sources."""
    values = None
    for df in division_sources:
        part = df.select("division")
        values = part if values is None else values.unionByName(part)
    distinct = values.distinct()
    return distinct.select("division", division_rank(F.col("division")).alias("rank"))


def origin_families(resolved: DataFrame) -> DataFrame:
    """Each distinct previous-division value with its origin family."""
    return resolved.select("prev_division").distinct().select(
        "prev_division", origin_family(F.col("prev_division")).alias("origin_family")
    )


def division_transfer_flow(market: DataFrame) -> DataFrame:
    """Squad members each division drew from each origin family, with the
    share of the division's rows."""
    counts = (
        market.where(F.col("division").isNotNull())
        .groupBy("division", "origin_family")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("division"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("rows") / total)


def club_recruitment_profile(market: DataFrame) -> DataFrame:
    """Per club: squad rows, counts per recruitment class and highlights."""
    tc = F.col("transfer_class")
    highlight = F.lit(True)
    if "international" in market.columns:
        highlight = ~F.col("international").eqNullSafe(config.NOT_ANSWERED)
        if "top_academy" in market.columns:
            highlight = highlight | ~F.col("top_academy").eqNullSafe(config.NOT_ANSWERED)
    else:
        highlight = F.lit(False)
    return (
        market.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(
            F.count(F.lit(1)).alias("squad_rows"),
            F.count_if(tc == config.CLASS_STAYED).alias("stayed"),
            F.count_if(tc == config.CLASS_FROM_HIGHER).alias("from_higher"),
            F.count_if(tc == config.CLASS_FROM_LOWER).alias("from_lower"),
            F.count_if(tc == config.CLASS_SAME_LEVEL).alias("same_level"),
            F.count_if(tc == "Formação").alias("from_youth"),
            F.count_if(tc == "Estrangeiro").alias("from_abroad"),
            F.count_if(tc.isin("Primeira Liga", "Segunda Liga")).alias("from_top_tiers"),
            F.count_if(highlight).alias("highlights"),
        )
    )


def feeder_clubs_per_division(market: DataFrame, n: int = 5) -> DataFrame:
    """Per division, the ``n`` previous clubs that supplied most squad
    members (stayed, unknown and null previous clubs left out)."""
    counts = (
        market.where(
            F.col("division").isNotNull()
            & F.col("prev_club").isNotNull()
            & ~F.col("prev_club").isin(config.STAYED, config.UNKNOWN)
        )
        .groupBy("division", "prev_club")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    order = (F.col("players").desc(), F.col("prev_club").asc())
    return top_n_per_group(counts, ["division"], order, n).select("division", "rank", "prev_club", "players")


def club_age_profile(players: DataFrame, age_limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Per club: curated players, how many have a known age, the mean known
    age, and how many (and what share of the known ages) are under age."""
    counts = (
        players.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count("age").alias("known_ages"),
            F.avg("age").alias("mean_age"),
            F.count_if(F.col("age") < F.lit(age_limit)).alias("under_23"),
        )
    )
    return counts.withColumn(
        "under_23_share",
        F.when(F.col("known_ages") > 0, F.lit(100.0) * F.col("under_23") / F.col("known_ages")),
    )


def transfer_type_mix(market: DataFrame) -> DataFrame:
    """Per division: squad members by how they arrived (null as its own
    type), with the share of the division's rows."""
    counts = (
        market.where(F.col("division").isNotNull())
        .groupBy("division", "transfer_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("division"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("rows") / total)
