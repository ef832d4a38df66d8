"""Streams of squad rows: the classified market and class counts.

State is kept in club buckets — the squad rows seen, their classification
and the rows per (club, recruitment class) — plus one small table: each
club's first and last market row.

A row's class depends on its own columns, on the previous-season map (a
fixed table) and on the current map, where clubs the club map lacks take
the division of their first market row.  A batch changes the current map
only for its own clubs, so it re-classifies exactly the buckets of its
clubs; late rows (an earlier row id) are handled the same way.  When the
previous-season map is absent the current map stands in for it, and a
club's change can then reach rows of any club, so every bucket is
re-classified.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scoutspark import config, schema
from scoutspark.operators.filters import exclude_divisions
from scoutspark.operators.market import (
    classify_market,
    current_map_from_ends,
    market_ends,
    merge_market_ends,
    previous_division_map,
)
from scoutspark.sources.versioned import publish_buckets, read_bucket_manifest, read_bucketed
from scoutspark.streaming.runner import run_available

RAW_PART, CLASSIFIED_PART, COUNTS_PART, ENDS_PART = "raw", "classified", "class_counts", "ends"
CLASS_COUNTS = StructType(
    [StructField("club", StringType()), StructField("transfer_class", StringType()), StructField("rows", LongType())]
)
ENDS = StructType(
    [
        StructField("club", StringType()),
        StructField("first_row_id", LongType()),
        StructField("first_division", StringType()),
        StructField("last_row_id", LongType()),
        StructField("last_division", StringType()),
    ]
)
DEFAULT_BUCKETS = 32


def club_bucket(club: Column, buckets: int) -> Column:
    """Hash bucket of a club (null clubs share one bucket)."""
    return F.pmod(F.xxhash64(club), F.lit(buckets)).cast("int")


def class_counts(classified: DataFrame) -> DataFrame:
    """Squad rows per (non-null club, recruitment class)."""
    return (
        classified.where(F.col("club").isNotNull())
        .groupBy("club", "transfer_class")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def merge_squad_batch(
    spark: SparkSession,
    batch: DataFrame,
    club_division: DataFrame | None,
    club_division_prev: DataFrame | None,
    root: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Add a batch of squad rows to the state at ``root`` and publish it."""
    current = read_bucket_manifest(spark, root)
    rows = batch.select(*schema.MARKET.fieldNames()).withColumn("bucket", club_bucket(F.col("club"), buckets))
    batch_ends = market_ends(exclude_divisions(rows, config.MARKET_EXCLUDED_DIVISIONS))
    if current is None:
        manifest, ends = None, batch_ends
        touched = None
    else:
        path, manifest = current
        ends = merge_market_ends(spark.read.schema(ENDS).parquet(posixpath.join(path, ENDS_PART)), batch_ends)
        # At most ``buckets`` values, so the list is bounded.
        touched = None if club_division_prev is None else [
            r["bucket"] for r in rows.select("bucket").distinct().collect()
        ]
        seen = read_bucketed(spark, manifest, RAW_PART, schema.MARKET, touched)
        rows = seen.withColumn("bucket", club_bucket(F.col("club"), buckets)).unionByName(rows)
    # row_id is unique in the source: a copy can only come from a replayed batch.
    rows = rows.dropDuplicates(["row_id"])
    current_map = current_map_from_ends(club_division, ends)
    prev_map = previous_division_map(club_division_prev, current_map)
    classified = classify_market(rows, current_map, prev_map)
    counts = class_counts(classified).withColumn("bucket", club_bucket(F.col("club"), buckets))
    publish_buckets(
        spark,
        root,
        {RAW_PART: rows, CLASSIFIED_PART: classified, COUNTS_PART: counts},
        {ENDS_PART: ends},
        manifest,
    )


def refresh_market(
    spark: SparkSession,
    squad_rows: DataFrame,
    club_division: DataFrame | None,
    club_division_prev: DataFrame | None,
    root: str,
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, DataFrame]:
    """Keep the classified market (and its class counts) at ``root`` current
    with a stream of squad rows; returns both tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_squad_batch(spark, batch, club_division, club_division_prev, root, buckets)

    run_available(squad_rows, handle, root)
    current = read_bucket_manifest(spark, root)
    if current is None:
        return {
            CLASSIFIED_PART: spark.createDataFrame([], schema.MARKET_CLASSIFIED),
            COUNTS_PART: spark.createDataFrame([], CLASS_COUNTS),
        }
    _, manifest = current
    return {
        CLASSIFIED_PART: read_bucketed(spark, manifest, CLASSIFIED_PART, schema.MARKET_CLASSIFIED),
        COUNTS_PART: read_bucketed(spark, manifest, COUNTS_PART, CLASS_COUNTS),
    }
