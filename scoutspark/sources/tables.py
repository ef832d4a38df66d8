"""Reading input tables."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from scoutspark import schema as schemas
from scoutspark.sources.versioned import CSV_OPTIONS

logger = logging.getLogger(__name__)

# Error conditions and messages that say a file or path can't be read as data.
UNREADABLE = (
    "FAILED_READ_FILE|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE|FileNotFoundException"
    "|is not a Parquet file|Could not read footer"
)

# Declared schema of each input table, by table name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "players": schemas.RAW_PLAYERS,
    "market": schemas.MARKET,
    "club_division": schemas.CLUB_DIVISION,
    "club_division_prev": schemas.CLUB_DIVISION,
    "club_geo": schemas.CLUB_GEO,
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of ``<name>.<fmt>`` tables."""
    return posixpath.join(base_dir, f"{name}.{fmt}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table with a declared schema (Parquet, CSV or JSON).

    Columns the file lacks come back as nulls; column pruning and filters
    still reach the scan.
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


# Columns that an input may supply beyond its declared ones.
EXTRA_COLUMNS = {"market": StructType([StructField("prev_division", StringType())])}


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``base_dir`` by its name.

    The table has the declared columns that its files hold, with their
    declared types, and extra columns that the rules know.  A column that the
    files lack is absent, so that a rule can tell it from one full of nulls.
    """
    path = table_path(base_dir, name)
    present = set(spark.read.parquet(path).columns)
    known = [*TABLE_SCHEMAS[name], *EXTRA_COLUMNS.get(name, [])]
    return read_table(spark, path, StructType([field for field in known if field.name in present]))


def _usable(df: DataFrame) -> bool:
    """True when the source can be read and has at least one row.

    ``isEmpty`` reads at most one row, so the check costs one small job.
    """
    try:
        return not df.isEmpty()
    except (PySparkException, Py4JJavaError) as error:
        return _unreadable(error)


def _unreadable(error: Exception) -> bool:
    """False for a missing path or an unreadable file, which is logged.

    Any other failure, such as a lost executor, says nothing about the
    source, so it is raised again instead of switching to other data.
    """
    if not isinstance(error, AnalysisException) and not re.search(UNREADABLE, str(error)):
        raise error
    logger.warning("skipping a source that can't be read: %s", str(error).splitlines()[0])
    return False


def load_first_available(
    spark: SparkSession,
    sources: Sequence[str | DataFrame],
    schema: StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """The first source that exists, can be read and has rows, unchanged.

    Sources are paths (read with ``schema``) or ready DataFrames.  Missing,
    unreadable and empty sources are skipped; when none qualifies the result
    is an empty table with ``schema``.
    """
    for source in sources:
        try:
            df = source if isinstance(source, DataFrame) else read_table(spark, source, schema, fmt)
        except AnalysisException:
            continue
        if _usable(df):
            return df
    return spark.createDataFrame([], schema)


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Read a table that may be missing, unreadable or empty; None then.

    Reading one row settles all three on the driver, so a caller can pick
    its plan (for example a fallback table) instead of carrying both.
    """
    try:
        df = read_named(spark, base_dir, name)
        return df if df.take(1) else None
    except (PySparkException, Py4JJavaError) as error:
        _unreadable(error)
        return None
