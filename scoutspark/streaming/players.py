"""Streams of stat lines: the curated players table and club coverage."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoutspark import schema
from scoutspark.operators.coverage import located_coverage
from scoutspark.plans.curated import COVERAGE_PART, PLAYERS_PART, read_state, upsert_batch
from scoutspark.sources.versioned import publish, read_current
from scoutspark.streaming.runner import run_available


def _merge_handler(
    spark: SparkSession, root: str, after: Callable[[], None] | None = None
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, posixpath.join(root, "curated"))
        if after is not None:
            after()

    return handle


def refresh_players(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Keep the curated players table under ``root`` current with a stream
    of raw lines; returns the table after every available line is applied."""
    run_available(lines, _merge_handler(spark, root), root)
    return read_state(spark, posixpath.join(root, "curated"))[PLAYERS_PART]


def refresh_club_coverage(spark: SparkSession, lines: DataFrame, geo: DataFrame, root: str) -> DataFrame:
    """Keep the club coverage table current with a stream of raw lines.

    The curated state keeps the counts per club and changes them with each
    merge, so a line that later loses the dedup leaves the counts and a replayed
    batch changes none.  The counts of located clubs are published after it."""
    coverage_root = posixpath.join(root, "coverage")

    def after() -> None:
        counts = read_state(spark, posixpath.join(root, "curated"))[COVERAGE_PART]
        publish(located_coverage(counts, geo), coverage_root)

    run_available(lines, _merge_handler(spark, root, after), root)
    return read_current(spark, coverage_root, schema.COVERAGE)
