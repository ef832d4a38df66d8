"""Running a stream to completion over the files available now."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutspark.sources.versioned import new_version_id


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (and, if ``recursive``, of its
    sub-folders) whose names match ``pattern``, with a declared schema;
    files added later are picked up by later runs.  ``folder`` may also be a
    single file."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder, but a path pattern for either.
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")


def _plain_path(path: Column) -> Column:
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def state_folder(spark: SparkSession, table: str, root: str) -> str:
    """The folder under ``root`` for a stream over the files of ``table``.

    A file stream knows the files that it has read by path alone.  It resumes
    only while all of these are there unchanged; otherwise progress and state
    start anew in another folder, so that a replaced file is read again and
    the rows that only its former version held leave the result.
    """
    logs = posixpath.join(root, "*", "_progress", "sources", "0")
    try:
        read = spark.read.schema("path string, timestamp long").json(logs)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return posixpath.join(root, new_version_id())
    read = read.where("path is not null").select(
        F.regexp_extract("_metadata.file_path", "([^/]+)/_progress/sources/0/[^/]+$", 1).alias("folder"),
        _plain_path(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))).alias("path"),
        "timestamp",
    )
    present = spark.read.format("binaryFile").load(table).select(
        _plain_path(F.col("path")).alias("path"), F.unix_millis("modificationTime").alias("timestamp"), F.lit(1).alias("same")
    )
    fits = (
        read.distinct().join(present, ["path", "timestamp"], "left")
        .groupBy("folder").agg(F.count("*").alias("files"), F.count("same").alias("unchanged"))
        .where("files = unchanged").orderBy(F.desc("files"), F.desc("folder")).first()
    )
    return posixpath.join(root, fits["folder"] if fits else new_version_id())


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    state_root: str,
    query_name: str | None = None,
) -> None:
    """Process every input available now, one micro-batch at a time, and stop.

    Progress lives in ``<state_root>/_progress`` so a later run resumes after
    the last committed batch.
    """
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", posixpath.join(state_root, "_progress"))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
