"""Curated tables published as whole versions.

A table lives in a folder with one sub-folder per version and a small
``_versions`` log.  A version is written completely first; only then is its
row appended to the log, and Spark's commit protocol makes that append appear
at once.  Readers resolve the newest logged version, so they see the old
table or the new one, never a mix, and a job stopped part way leaves at most
an unlogged folder that no reader looks at.  Rerunning a job publishes a new
version with the same rows.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

# CSV layout of published tables: a header line, quoted multi-line values,
# surrounding spaces kept (names differ by them), and nulls written as \N
# so that empty text stays empty text.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LOG_SCHEMA = StructType(
    [
        StructField("version", StringType(), False),
        StructField("path", StringType(), False),
        StructField("published_at", TimestampType(), False),
    ]
)


def _log_path(root: str) -> str:
    return posixpath.join(root, "_versions")


def new_version_id() -> str:
    """Sortable version id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _write(df: DataFrame, path: str, fmt: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def log_version(spark: SparkSession, root: str, version: str, path: str) -> None:
    """Make the fully written version at ``path`` the current one."""
    entry = spark.createDataFrame(
        [(version, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(_log_path(root))


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    version = new_version_id()
    path = posixpath.join(root, "data", version)
    _write(df, path, fmt, partition_by)
    log_version(df.sparkSession, root, version, path)
    return path


def publish_many(frames: dict[str, DataFrame], root: str) -> str:
    """Publish several tables as one version (all or none become current).

    Each frame is written as Parquet under ``<version>/<name>``; read them
    with :func:`read_current_part`.
    """
    if not frames:
        raise ValueError("nothing to publish")
    version = new_version_id()
    path = posixpath.join(root, "data", version)
    spark = None
    for name, df in frames.items():
        spark = df.sparkSession
        _write(df, posixpath.join(path, name), "parquet")
    log_version(spark, root, version, path)
    return path


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version, or None when there is none."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return None
    latest = log.orderBy(F.col("version").desc()).select("path").limit(1).collect()
    return latest[0]["path"] if latest else None


def read_current(
    spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame | None:
    """The newest published version of the table at ``root``, or None."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def read_current_part(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame | None:
    """Table ``name`` of the newest version published by :func:`publish_many`."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    return spark.read.schema(schema).parquet(posixpath.join(path, name))


# ---------------------------------------------------------------- bucketed state

BUCKET_MANIFEST = StructType(
    [
        StructField("part", StringType(), False),
        StructField("bucket", IntegerType(), False),
        StructField("path", StringType(), False),
    ]
)


def publish_buckets(
    spark: SparkSession,
    root: str,
    bucketed: dict[str, DataFrame],
    whole: dict[str, DataFrame | Callable[[str], DataFrame]],
    kept_manifest: DataFrame | None = None,
) -> str:
    """Publish state made of bucketed tables and small whole tables.

    Each frame in ``bucketed`` carries an int ``bucket`` column and is
    written partitioned by it.  The version's manifest lists, per bucketed
    table, the folder of every bucket: the ones just written, and for the
    rest the folders named by ``kept_manifest`` (the previous version's);
    a rewritten bucket must hold all of its rows.  Tables in ``whole`` are
    written in full afterwards; one given as a function is made from the
    version's folder, so that it can read the buckets written there.
    """
    version = new_version_id()
    path = posixpath.join(root, "data", version)
    written_parts = []
    for name, df in bucketed.items():
        part_path = posixpath.join(path, name)
        # Large buckets are split, so several tasks can write one bucket.
        df.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(part_path)
        present = (
            spark.read.schema(StructType([StructField("bucket", IntegerType())]))
            .option("basePath", part_path)
            .parquet(part_path)
            .select("bucket")
            .distinct()
        )
        written_parts.append(
            present.select(
                F.lit(name).alias("part"),
                "bucket",
                F.concat(F.lit(part_path + "/bucket="), F.col("bucket").cast("string")).alias("path"),
            )
        )
    for name, table in whole.items():
        df = table if isinstance(table, DataFrame) else table(path)
        df.write.mode("errorifexists").parquet(posixpath.join(path, name))
    manifest = None
    for part in written_parts:
        manifest = part if manifest is None else manifest.unionByName(part)
    if manifest is None:
        manifest = spark.createDataFrame([], BUCKET_MANIFEST)
    if kept_manifest is not None:
        manifest = manifest.unionByName(
            kept_manifest.join(manifest.select("part", "bucket"), on=["part", "bucket"], how="left_anti")
        )
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        posixpath.join(path, "_manifest")
    )
    log_version(spark, root, version, path)
    return path


def read_bucket_manifest(spark: SparkSession, root: str) -> tuple[str, DataFrame] | None:
    """The current version's folder and manifest, or None when unpublished."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    return path, spark.read.schema(BUCKET_MANIFEST).parquet(posixpath.join(path, "_manifest"))


def read_bucketed(
    spark: SparkSession, manifest: DataFrame, part: str, schema: StructType, buckets: list[int] | None = None
) -> DataFrame:
    """Rows of a bucketed table (optionally only some buckets).  The folder
    list has one entry per bucket, so collecting it is bounded."""
    entries = manifest.where(F.col("part") == part)
    if buckets is not None:
        entries = entries.where(F.col("bucket").isin(buckets))
    folders = [r["path"] for r in entries.select("path").collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
