"""Writing full report results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoutspark.sources.versioned import CSV_OPTIONS, publish, read_current

EXPORT_FORMATS = ("parquet", "csv")


def export_report(df: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write every row of ``df`` to ``folder`` and return the data read back.

    The whole result is written (never a page), with raw values and no index
    column, as Parquet or as CSV with a header line, so that ``folder`` reads as
    one data set.  It replaces what this application exported there before; a
    folder that holds anything else is left alone and raises an error.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    spark = df.sparkSession
    options = CSV_OPTIONS if fmt == "csv" else {}
    place = (spark.sparkContext.applicationId, folder.rstrip("/"))
    mode = "overwrite" if place in _exported else "errorifexists"
    df.write.mode(mode).format(fmt).options(**options).save(folder)
    _exported.add(place)
    return spark.read.format(fmt).schema(df.schema).options(**options).load(folder)


#: Folders that exports made, by application: only these may be replaced.
_exported: set[tuple[str, str]] = set()


def published(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the newest version of the table at ``root`` and read it back."""
    publish(df, root)
    return read_current(df.sparkSession, root, df.schema)
