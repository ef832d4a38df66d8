"""Curated tables kept by rebuild, batch merge and streams equal a full
rebuild, survive replays and restarts, and apply late rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import compare
from scoutspark import reference_sql, schema
from scoutspark.operators.market import prepare_market
from scoutspark.operators.coverage import club_coverage
from scoutspark.plans import curated
from scoutspark.plans.scouting import prepare_players, scouting_selection
from scoutspark.sources.tables import read_named
from scoutspark.streaming import market as stream_market
from scoutspark.streaming import players as stream_players
from scoutspark.streaming.runner import file_stream


def _same_rows(a, b):
    cols = a.columns
    return sorted(map(tuple, a.select(*cols).collect()), key=repr) == sorted(map(tuple, b.select(*cols).collect()), key=repr)


def _write_batches(df, folder, bounds):
    """Write ``df`` as one Parquet file per row_id range, in order."""
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col("row_id") >= lo) & (F.col("row_id") < hi)).coalesce(1)
        part.write.parquet(os.path.join(folder, f"batch-{i:03d}"))


def test_merging_batches_equals_a_rebuild_and_replays_change_nothing(spark, sample_dir, scratch_dir):
    raw = read_named(spark, sample_dir, "players")
    root = os.path.join(scratch_dir, "curated")
    curated.refresh_snapshot(spark, raw.where(F.col("row_id") % 3 == 0), root)
    curated.upsert_batch(spark, raw.where(F.col("row_id") % 3 == 1), root)
    curated.upsert_batch(spark, raw.where(F.col("row_id") % 3 == 2), root)
    merged = curated.read_state(spark, root)["players"]
    assert _same_rows(merged, prepare_players(raw))
    curated.upsert_batch(spark, raw.where(F.col("row_id") % 3 == 1), root)
    assert _same_rows(curated.read_state(spark, root)["players"], prepare_players(raw))


def test_a_merge_rewrites_only_the_buckets_of_its_names(spark, sample_dir, scratch_dir):
    raw = read_named(spark, sample_dir, "players")
    root = os.path.join(scratch_dir, "curated")
    curated.refresh_snapshot(spark, raw, root, buckets=8)
    before = {r["bucket"]: r["path"] for r in curated.read_state(spark, root)["manifest"].collect()}
    assert len(before) == 8
    name = raw.where(F.col("player").isNotNull()).first()["player"]
    curated.upsert_batch(spark, raw.where(F.col("player") == name), root, buckets=8)
    after = {r["bucket"]: r["path"] for r in curated.read_state(spark, root)["manifest"].collect()}
    assert set(after) == set(before)
    assert sum(before[b] != after[b] for b in before) == 1
    assert _same_rows(curated.read_state(spark, root)["players"], prepare_players(raw))


def test_late_lines_win_when_they_rank_first(spark, scratch_dir):
    # made-up lines: the late one was scraped earlier but has more games
    names = schema.RAW_PLAYERS.fieldNames()

    def line(row_id, games, club, scraped):
        values = {"row_id": row_id, "player": "Ana", "club": club, "games": str(games), "mins": "90",
                  "scraped_at": scraped}
        return tuple(values.get(n) for n in names)

    first = spark.createDataFrame([line(2, 10, "X", dt.datetime(2026, 1, 2))], schema.RAW_PLAYERS)
    late = spark.createDataFrame([line(1, 30, "Y", dt.datetime(2025, 12, 1))], schema.RAW_PLAYERS)
    root = os.path.join(scratch_dir, "late")
    curated.refresh_snapshot(spark, first, root)
    got = curated.upsert_batch(spark, late, root).collect()
    assert [(r["row_id"], r["club"]) for r in got] == [(1, "Y")]


def test_player_stream_restarts_without_loss_or_repeats(spark, sample_dir, scratch_dir):
    raw = read_named(spark, sample_dir, "players")
    source = os.path.join(scratch_dir, "incoming")
    _write_batches(raw, source, [(0, 400), (400, 800)])
    root = os.path.join(scratch_dir, "state")
    stream = file_stream(spark, source, schema.RAW_PLAYERS, recursive=True)
    partial = stream_players.refresh_players(spark, stream, root)
    assert _same_rows(partial, prepare_players(raw.where(F.col("row_id") < 800)))
    _write_batches(raw, os.path.join(source, "more"), [(800, 10**12)])
    final = stream_players.refresh_players(spark, file_stream(spark, source, schema.RAW_PLAYERS, recursive=True), root)
    assert _same_rows(final, prepare_players(raw))
    again = stream_players.refresh_players(spark, file_stream(spark, source, schema.RAW_PLAYERS, recursive=True), root)
    assert _same_rows(again, prepare_players(raw))


def test_coverage_stream_matches_batch_coverage(spark, sample_dir, scratch_dir):
    raw = read_named(spark, sample_dir, "players")
    geo = read_named(spark, sample_dir, "club_geo")
    source = os.path.join(scratch_dir, "incoming")
    _write_batches(raw, source, [(0, 500), (500, 10**12)])
    stream = file_stream(spark, source, schema.RAW_PLAYERS, max_files_per_trigger=1, recursive=True)
    got = stream_players.refresh_club_coverage(spark, stream, geo, os.path.join(scratch_dir, "state"))
    assert _same_rows(got, club_coverage(scouting_selection(prepare_players(raw)), geo))


def test_market_stream_reclassifies_earlier_rows(spark, sample_dir, scratch_dir):
    market = read_named(spark, sample_dir, "market")
    current = read_named(spark, sample_dir, "club_division")
    previous = read_named(spark, sample_dir, "club_division_prev")
    source = os.path.join(scratch_dir, "incoming")
    ids = sorted(r["row_id"] for r in market.select("row_id").collect())
    middle = ids[len(ids) // 2]
    _write_batches(market, source, [(middle, 10**18), (0, middle)])  # later rows first, then the earlier ones
    stream = file_stream(spark, source, schema.MARKET, max_files_per_trigger=1, recursive=True)
    got = stream_market.refresh_market(spark, stream, current, previous, os.path.join(scratch_dir, "state"))
    want = prepare_market(market, current, previous)
    assert _same_rows(got[stream_market.CLASSIFIED_PART], want)
    counts = want.where(F.col("club").isNotNull()).groupBy("club", "transfer_class").count().withColumnRenamed("count", "rows")
    assert _same_rows(got[stream_market.COUNTS_PART], counts)


def test_snapshot_job_matches_reference(spark, sample_dir):
    from scoutspark import jobs

    problems = compare(jobs.refresh_players_snapshot(spark, sample_dir), sample_dir, reference_sql.PREPARE_PLAYERS_SQL)
    assert not problems


def test_market_stream_without_a_previous_season_map(spark, sample_dir, scratch_dir):
    market = read_named(spark, sample_dir, "market")
    current = read_named(spark, sample_dir, "club_division")
    source = os.path.join(scratch_dir, "incoming")
    ids = sorted(r["row_id"] for r in market.select("row_id").collect())
    third = ids[len(ids) // 3]
    _write_batches(market, source, [(third, 10**18), (0, third)])
    stream = file_stream(spark, source, schema.MARKET, max_files_per_trigger=1, recursive=True)
    got = stream_market.refresh_market(spark, stream, current, None, os.path.join(scratch_dir, "state"), buckets=4)
    assert _same_rows(got[stream_market.CLASSIFIED_PART], prepare_market(market, current, None))
