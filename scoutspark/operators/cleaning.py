"""Cleaning and enrichment of raw stat lines."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutspark import config
from scoutspark.functions import (
    age_on,
    clean_stat,
    finite_or_zero,
    parse_birth_date,
    parse_decimal,
    percent_encode,
    report_text,
    round_half_even,
)


def conform_columns(df: DataFrame, headers: Mapping[str, Sequence[str]], table: StructType) -> DataFrame:
    """The declared columns of ``table`` from a file with headers of its own.

    ``headers`` lists the headers a column may have, the preferred one first; the
    column's own name comes before all of them.  A column without any of them is
    null, a value that its type can't hold is null, and other columns are left out.
    """
    columns = []
    for field in table:
        found = next((h for h in (field.name, *headers.get(field.name, ())) if h in df.columns), None)
        value = F.lit(None) if found is None else F.col(f"`{found}`")
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def coerce_stats(df: DataFrame, columns: Sequence[str] = config.STAT_COLUMNS) -> DataFrame:
    """Read the stat columns still held as text as doubles; null, junk and
    NaN become 0.  Columns already numeric are left as they are."""
    types = dict(df.dtypes)
    text = [c for c in columns if types.get(c) == "string"]
    return df.withColumns({c: clean_stat(c) for c in text}) if text else df


def minutes_per_goal(df: DataFrame) -> DataFrame:
    """``mins / goals`` to two places; 0 with no goals or a non-finite ratio."""
    ratio = finite_or_zero(F.try_divide(F.col("mins"), F.col("goals")))
    return df.withColumn("mins_per_goal", round_half_even(ratio, 2))


def club_max_games(df: DataFrame) -> DataFrame:
    """Largest cleaned games per non-null club (partial aggregation, so a
    club holding a large share of all lines costs no more than any other)."""
    return (
        df.where(F.col("club").isNotNull())
        .groupBy("club")
        .agg(F.max("games").alias("club_max_games"))
    )


def team_time_share(df: DataFrame, club_max: DataFrame) -> DataFrame:
    """Share of the club's possible minutes, to one place.

    ``club_max`` holds each club's largest games over all of its lines (see
    :func:`club_max_games`); it is one row per club, so the join keeps the
    row count.  0 for a null club, a zero maximum or a non-finite result;
    values above 100 are kept.
    """
    joined = df.join(club_max, on="club", how="left")
    share = finite_or_zero(F.try_divide(F.col("mins"), F.col("club_max_games") * F.lit(90.0)) * F.lit(100.0))
    return joined.withColumn(
        "team_time_pct",
        F.when(F.col("club").isNull(), F.lit(0.0)).otherwise(round_half_even(share, 1)),
    ).drop("club_max_games")


def stored_age(c: str = "age"):
    """Integer part of a stored age text that reads as a finite number."""
    value = parse_decimal(c)
    finite = value.isNotNull() & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value.try_cast("int"))


def resolve_age(df: DataFrame, as_of: _dt.date = config.AS_OF, keep_birth_date: bool = False) -> DataFrame:
    """Age from the stored age, else from the birth-date text, as of ``as_of``."""
    birth = parse_birth_date("birth_date_raw") if "birth_date_raw" in df.columns else F.lit(None).cast("date")
    stored = stored_age("age") if "age" in df.columns else F.lit(None).cast("int")
    out = df.withColumn("birth_date", birth).withColumn(
        "age", F.coalesce(stored, age_on(F.col("birth_date"), as_of)).cast("int")
    )
    return out if keep_birth_date else out.drop("birth_date")


def add_links(df: DataFrame, links: config.LinkPrefixes = config.LinkPrefixes()) -> DataFrame:
    """External profile link (valid ids only) and the report-request link."""
    pid = F.col("player_id")
    profile = F.when(pid.isNotNull() & (pid >= 0), F.concat(F.lit(links.profile), pid.cast("string")))
    text = report_text(F.col("player"), F.col("club"))
    return df.withColumns(
        {
            "profile_url": profile,
            "report_url": F.concat(F.lit(links.report), percent_encode(text)),
        }
    )
