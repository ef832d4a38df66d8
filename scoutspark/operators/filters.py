"""Row filters.  Each returns a predicate-filtered DataFrame; inactive
filters add nothing to the plan, and active ones are pushed to the scan
where the column comes straight from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark import config


def filter_in(df: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """AND of optional IN-lists; an empty list is no filter and a null value
    fails an active one.  Lists on columns the input lacks are ignored."""
    for column, values in selections.items():
        if values and column in df.columns:
            df = df.where(F.col(column).isin(list(values)))
    return df


def filter_age_range(df: DataFrame, age_range: tuple[int, int] | None) -> DataFrame:
    """Inclusive age range that keeps unknown ages."""
    if age_range is None:
        return df
    lo, hi = age_range
    return df.where(F.col("age").isNull() | F.col("age").between(lo, hi))


def filter_min(df: DataFrame, column: str, at_least: float) -> DataFrame:
    """Inclusive floor on a column."""
    return df.where(F.col(column) >= F.lit(at_least))


def filter_under_age(df: DataFrame, limit: int = config.YOUTH_AGE_LIMIT) -> DataFrame:
    """Known ages strictly below ``limit``; unknown ages are dropped."""
    return df.where(F.col("age") < F.lit(limit))


def drop_unlocated(geo: DataFrame) -> DataFrame:
    """Club coordinates with both lat and lon present."""
    return geo.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def exclude_divisions(df: DataFrame, codes: Sequence[str] = config.MARKET_EXCLUDED_DIVISIONS) -> DataFrame:
    """Drop rows in the listed divisions; null divisions stay."""
    return df.where(F.col("division").isNull() | ~F.col("division").isin(list(codes)))


def filter_international(df: DataFrame, choice: Sequence[str]) -> DataFrame:
    """``Sim`` alone keeps values other than ``Não`` (nulls included);
    ``Não`` alone keeps ``Não``; both or neither keep everything."""
    if "international" not in df.columns:
        return df
    yes, no = config.INTERNATIONAL_YES in choice, config.INTERNATIONAL_NO in choice
    col = F.col("international")
    if yes and not no:
        return df.where(~col.eqNullSafe(config.NOT_ANSWERED))
    if no and not yes:
        return df.where(col == F.lit(config.NOT_ANSWERED))
    return df


def filter_pedigree(df: DataFrame) -> DataFrame:
    """Rows with an international cap or a top-academy past (a null counts
    as not ``Não``).  Without an ``international`` column there is nothing
    to judge, so no row qualifies; a missing ``top_academy`` drops its term."""
    if "international" not in df.columns:
        return df.where(F.lit(False))
    test = ~F.col("international").eqNullSafe(config.NOT_ANSWERED)
    if "top_academy" in df.columns:
        test = test | ~F.col("top_academy").eqNullSafe(config.NOT_ANSWERED)
    return df.where(test)
