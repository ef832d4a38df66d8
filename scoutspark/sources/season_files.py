"""Season exports as clubs and leagues deliver them: CSV or JSON files with their own headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoutspark import config, schema
from scoutspark.operators.cleaning import conform_columns

#: An empty field is null and a quoted empty one is empty text; quotes inside
#: values are doubled; values keep their spaces and may hold line breaks.
CSV_FILES = {
    "header": "true", "multiLine": "true", "escape": '"', "nullValue": "\x00", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}
#: One object per line; a key that a line lacks is null there.
JSON_FILES = {"primitivesAsString": "true", "mode": "FAILFAST"}


def read_export(
    spark: SparkSession, path: str, fmt: str, headers: Mapping[str, Sequence[str]], table: StructType
) -> DataFrame:
    """The rows of one export (``csv`` or ``json``) under the declared columns of ``table``.

    A file that can't be read as ``fmt`` raises an error instead of losing rows.
    A CSV file is read by one task, since line breaks may stand inside values, so
    a large export should come as several files in a folder.
    """
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported export format {fmt!r}; use csv or json")
    rows = spark.read.format(fmt).options(**(CSV_FILES if fmt == "csv" else JSON_FILES)).load(path)
    return conform_columns(rows, headers, table)


def read_exports(
    spark: SparkSession, files: Sequence[tuple[str, str]], headers: Mapping[str, Sequence[str]], table: StructType
) -> DataFrame:
    """The rows of several exports, given as pairs of path and format."""
    rows = spark.createDataFrame([], table)
    for path, fmt in files:
        rows = rows.unionByName(read_export(spark, path, fmt, headers, table))
    return rows


def read_player_exports(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """Raw stat lines from season exports."""
    return read_exports(spark, files, config.PLAYER_HEADERS, schema.RAW_PLAYERS)


def read_squad_exports(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """Squad rows from squad lists."""
    return read_exports(spark, files, config.SQUAD_HEADERS, schema.MARKET)
