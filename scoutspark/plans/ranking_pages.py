"""A whole ranking published in order, for readers that turn its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark.operators.rankings import top_scorers
from scoutspark.sources.versioned import publish

PAGE_ROWS = 50


def publish_ranking(selection: DataFrame, root: str) -> DataFrame:
    """Rank the selected players by goals and publish all of them under ``root``.

    The files follow the ranking, so a reader that asks for some positions or
    goals opens only the files and row groups that hold them.
    """
    ranking = top_scorers(selection)
    return ranking.sparkSession.read.schema(ranking.schema).parquet(publish(ranking, root))


def page_index(ranking: DataFrame, size: int = PAGE_ROWS) -> DataFrame:
    """Per page, its number of rows and the keys of its first and last row."""
    page = (F.floor((F.col("position") - 1) / size) + 1).alias("page")
    ends = {
        f"{end}_{column}": pick(column, "position")
        for end, pick in (("first", F.min_by), ("last", F.max_by)) for column in ("row_id", "goals")
    }
    return ranking.groupBy(page).agg(F.count("*").alias("rows"), *[value.alias(name) for name, value in ends.items()])


def page_after(ranking: DataFrame, last_goals: float, last_row_id: int, size: int = PAGE_ROWS) -> DataFrame:
    """The page that follows the row with these keys, without ranking again.

    ``ranking`` is a published one.  Empty after the last row, and for a row that
    it doesn't hold.
    """
    last = ranking.where((F.col("goals") == last_goals) & (F.col("row_id") == last_row_id)).select("position").first()
    if last is None:
        return ranking.limit(0)
    return ranking.where(F.col("position").between(last["position"] + 1, last["position"] + size)).orderBy("position")
