"""Ordered market lists: transfers by previous club and the highlights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark.operators.filters import filter_pedigree
from scoutspark.operators.ordering import ranked_report

TRANSFER_LIST_COLUMNS = (
    "position", "row_id", "player", "club", "division", "prev_club", "prev_division",
    "transfer_type", "transfer_class", "profile_url",
)
HIGHLIGHT_COLUMNS = (
    "position", "row_id", "player", "club", "age", "prev_club", "international", "top_academy",
    "profile_url",
)


def transfer_list(selection: DataFrame) -> DataFrame:
    """Every selected squad member (stayers included) by previous club."""
    order = (F.col("prev_club").asc_nulls_last(), F.col("row_id").asc())
    return ranked_report(selection, order, TRANSFER_LIST_COLUMNS)


def transfer_highlights(selection: DataFrame) -> DataFrame:
    """Selected squad members with an international cap or a top-academy
    past, by club and then player (nulls last)."""
    kept = filter_pedigree(selection)
    order = (F.col("club").asc_nulls_last(), F.col("player").asc_nulls_last(), F.col("row_id").asc())
    cols = [c for c in HIGHLIGHT_COLUMNS if c == "position" or c in kept.columns]
    return ranked_report(kept, order, cols)
