"""The curated players table as a maintained, versioned table.

State is published as one version holding:

* the name rows — one enriched winning line per player name, stored without
  the share of playing time and split into hash buckets of the name;
* the club maxima — each club's largest games over every line seen, which
  the share of playing time needs even for lines that lost the dedup;
* the coverage counts — players observed and reports available per club,
  changed by what a merge adds and takes away;
* a manifest naming the folder of every bucket.

The share of playing time is derived when the state is read (a join with
the small club-maxima table), so a change in a club's maximum never
rewrites stored rows.  A merge rewrites only the buckets of the names in
the batch: its manifest points at the new folders for those and at earlier
versions' folders for the rest.  A rebuild writes every bucket.  Merges are
idempotent (the winner per name and the club maxima are maxima), and a
merge stopped part way never becomes the current version.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from scoutspark import config, schema
from scoutspark.operators import cleaning
from scoutspark.operators.coverage import club_counts
from scoutspark.operators.dedup import best_per_key
from scoutspark.operators.filters import filter_min
from scoutspark.plans.scouting import curate_winners, ordering_ready
from scoutspark.sources.versioned import publish_buckets, read_bucket_manifest, read_bucketed

CLUB_MAX = StructType([StructField("club", StringType()), StructField("club_max_games", DoubleType())])
STORED_COLUMNS = tuple(c for c in schema.CURATED_COLUMNS if c != "team_time_pct")
STORED = StructType([schema.CURATED_PLAYERS[c] for c in STORED_COLUMNS])
PLAYERS_PART, ROWS_PART, CLUB_MAX_PART, MANIFEST_PART = "players", "rows", "club_max", "manifest"
LAYOUT_PART, COVERAGE_PART = "layout", "coverage"
COVERAGE = StructType([schema.COVERAGE[c] for c in ("club", "players_observed", "reports_available")])

# A merge rewrites the name buckets its names fall in, so a table is built with
# as many buckets as keep each a modest file.
FEWEST_BUCKETS = 32
BUCKET_ROWS = 50_000


def bucket_count(lines: DataFrame) -> int:
    """Buckets for a table built from ``lines``."""
    return max(FEWEST_BUCKETS, -(-lines.count() // BUCKET_ROWS))


def coverage_counts(rows: DataFrame) -> DataFrame:
    """Players observed and reports available per club among stored rows."""
    return club_counts(filter_min(rows, "games", config.DEFAULT_MIN_GAMES))


def changed_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts per club after some rows came and others went."""
    taken = removed.select("club", *[(-F.col(c)).alias(c) for c in COVERAGE.names[1:]])
    sums = counts.unionByName(added).unionByName(taken).groupBy("club").agg(*[F.sum(c).alias(c) for c in COVERAGE.names[1:]])
    return sums.where("players_observed > 0")


def name_bucket(name: Column, buckets: int) -> Column:
    """Hash bucket of a player name (null names share one bucket)."""
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def _stored_rows(lines: DataFrame, settings: config.CurationSettings, buckets: int) -> DataFrame:
    winners = curate_winners(lines, settings).select(*STORED_COLUMNS)
    return winners.withColumn("bucket", name_bucket(F.col(settings.dedup_key), buckets))


def _layout(spark: SparkSession, buckets: int) -> DataFrame:
    """The bucket count, stored with the table it was built with."""
    return spark.range(1).select(F.lit(buckets).cast("int").alias("buckets"))


def read_state(spark: SparkSession, root: str, buckets: list[int] | None = None) -> dict[str, DataFrame] | None:
    """The current state: stored rows (all, or only some buckets), club
    maxima, manifest, and the curated players (stored rows with the share
    of playing time)."""
    current = read_bucket_manifest(spark, root)
    if current is None:
        return None
    path, manifest = current
    rows = read_bucketed(spark, manifest, ROWS_PART, STORED, buckets)
    club_max = spark.read.schema(CLUB_MAX).parquet(posixpath.join(path, CLUB_MAX_PART))
    players = cleaning.team_time_share(rows, club_max).select(*schema.CURATED_COLUMNS)
    layout = spark.read.schema("buckets INT").parquet(posixpath.join(path, LAYOUT_PART))
    coverage = spark.read.schema(COVERAGE).parquet(posixpath.join(path, COVERAGE_PART))
    return {COVERAGE_PART: coverage, LAYOUT_PART: layout, ROWS_PART: rows, CLUB_MAX_PART: club_max, MANIFEST_PART: manifest, PLAYERS_PART: players}


def _written_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows that one version wrote anew."""
    return spark.read.schema(STORED).parquet(posixpath.join(path, ROWS_PART))


def refresh_snapshot(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    settings: config.CurationSettings = config.CurationSettings(),
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild the curated table from the whole input and swap it in."""
    buckets = buckets or bucket_count(raw)
    lines = ordering_ready(raw)
    rows = _stored_rows(lines, settings, buckets)
    whole = {
        CLUB_MAX_PART: cleaning.club_max_games(lines.select("club", "games")),
        LAYOUT_PART: _layout(spark, buckets),
        COVERAGE_PART: lambda path: coverage_counts(_written_rows(spark, path)),
    }
    publish_buckets(spark, root, {ROWS_PART: rows}, whole)
    return read_state(spark, root)[PLAYERS_PART]


def upsert_batch(
    spark: SparkSession,
    batch_raw: DataFrame,
    root: str,
    settings: config.CurationSettings = config.CurationSettings(),
    buckets: int | None = None,
) -> DataFrame:
    """Merge a batch of raw lines into the current curated table, keyed by
    player name, and publish the result.

    A batch line replaces the kept line of its name only if it wins the
    dedup order.  Only the buckets of the batch's names are read and
    rewritten; club maxima take the batch's lines into account, and the
    share of playing time of every row of a club whose maximum changed
    follows on the next read.  Coverage counts change by the difference
    between the old and the new rows of those buckets, so a batch that is
    merged again changes none.
    """
    state = read_state(spark, root)
    if state is None:
        return refresh_snapshot(spark, batch_raw, root, settings, buckets)
    # Names must fall in the buckets that the table was built with.
    buckets = state[LAYOUT_PART].first()["buckets"]
    lines = ordering_ready(batch_raw)
    batch_rows = _stored_rows(lines, settings, buckets)
    batch_max = cleaning.club_max_games(lines.select("club", "games"))
    # At most ``buckets`` values, so the list is bounded.
    touched = [r["bucket"] for r in batch_rows.select("bucket").distinct().collect()]
    old_touched = read_bucketed(spark, state[MANIFEST_PART], ROWS_PART, STORED, touched).withColumn(
        "bucket", name_bucket(F.col(settings.dedup_key), buckets)
    )
    merged = best_per_key(
        old_touched.unionByName(batch_rows),
        ["bucket", settings.dedup_key],
        [F.col("games"), F.col("mins"), -F.col("row_id")],
    )
    club_max = (
        state[CLUB_MAX_PART].unionByName(batch_max).groupBy("club").agg(F.max("club_max_games").alias("club_max_games"))
    )
    whole = {
        CLUB_MAX_PART: club_max,
        LAYOUT_PART: _layout(spark, buckets),
        COVERAGE_PART: lambda path: changed_counts(
            state[COVERAGE_PART], coverage_counts(_written_rows(spark, path)), coverage_counts(old_touched)
        ),
    }
    publish_buckets(spark, root, {ROWS_PART: merged}, whole, state[MANIFEST_PART])
    return read_state(spark, root)[PLAYERS_PART]
