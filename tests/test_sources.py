"""Source fallback, declared schemas, exports and versioned tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scoutspark import schema
from scoutspark.sources import export_report, load_first_available, publish, read_current
from scoutspark.sources.tables import read_named, table_path
from scoutspark.sources.versioned import CSV_OPTIONS


def test_fallback_skips_missing_empty_and_unreadable_sources(spark, sample_dir, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], schema.RAW_PLAYERS).write.parquet(empty)
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as handle:
        handle.write(b"made-up bytes that are not parquet")  # deliberately corrupt, made up for the test
    good = table_path(sample_dir, "players")
    got = load_first_available(spark, [os.path.join(scratch_dir, "missing"), empty, broken, good], schema.RAW_PLAYERS)
    assert got.count() == read_named(spark, sample_dir, "players").count()
    none = load_first_available(spark, [os.path.join(scratch_dir, "missing"), empty], schema.RAW_PLAYERS)
    assert none.count() == 0 and none.schema == schema.RAW_PLAYERS


def test_declared_schema_fills_absent_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "thin")
    spark.createDataFrame([(1, "A")], "row_id BIGINT, player STRING").write.parquet(path)
    df = spark.read.schema(schema.RAW_PLAYERS).parquet(path)
    row = df.first()
    assert row["row_id"] == 1 and row["club"] is None and df.columns == schema.RAW_PLAYERS.fieldNames()


def _by_id(row):
    return row["id"]


def test_export_round_trips_in_both_formats(spark, scratch_dir):
    # made-up rows with separators, quotes, empty text and nulls
    rows = [(1, 'a,"b"', "", 1.25, None), (2, None, "x\ny", -0.1, 3), (3, "Zé", " ", 1e-7, 0)]
    df = spark.createDataFrame(rows, "id BIGINT, s STRING, t STRING, v DOUBLE, n INT")
    for fmt in ("parquet", "csv"):
        folder = os.path.join(scratch_dir, fmt)
        first = export_report(df, folder, fmt)
        assert sorted(first.collect(), key=_by_id) == sorted(df.collect(), key=_by_id), fmt
        export_report(df.where(F.col("id") > 1), folder, fmt)
        later = df.where(F.col("id") > 1).collect()
        plain = spark.read.schema(df.schema).format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {})).load(folder)
        assert sorted(plain.collect(), key=_by_id) == sorted(later, key=_by_id), fmt


def test_export_leaves_foreign_folders_alone(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mine")
    spark.range(3).write.parquet(folder)
    with pytest.raises(AnalysisException):
        export_report(spark.range(1), folder)
    assert spark.read.parquet(folder).count() == 3


def test_readers_see_the_newest_published_version(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    assert read_current(spark, root, schema.CLUB_DIVISION) is None
    publish(spark.createDataFrame([(1, "A", "X")], schema.CLUB_DIVISION), root)
    publish(spark.createDataFrame([(2, "B", "Y"), (3, "C", None)], schema.CLUB_DIVISION), root)
    got = sorted(r["row_id"] for r in read_current(spark, root, schema.CLUB_DIVISION).collect())
    assert got == [2, 3]


def test_market_falls_back_to_selected_players_only_without_a_squad_source(spark, sample_dir, scratch_dir):
    from scoutspark import jobs
    from scoutspark.plans.market import FALLBACK_COLUMNS, load_market

    selection = jobs.selected_players(spark, sample_dir)
    missing = [os.path.join(scratch_dir, "no-market")]
    fallback = load_market(spark, missing, lambda: selection)
    assert tuple(fallback.columns) == FALLBACK_COLUMNS
    assert fallback.count() == selection.count()
    present = load_market(spark, [table_path(sample_dir, "market")], lambda: selection)
    assert present.count() == read_named(spark, sample_dir, "market").count()
    without_history = load_market(spark, missing, lambda: selection.drop("prev_club"))
    assert without_history.count() == 0 and without_history.schema == schema.MARKET


def test_previous_map_falls_back_only_without_a_usable_previous_table(spark, sample_dir, scratch_dir):
    from scoutspark import jobs

    for case in ("missing", "empty"):
        folder = os.path.join(scratch_dir, case)
        for name in ("market", "club_division"):
            read_named(spark, sample_dir, name).write.parquet(table_path(folder, name))
        if case == "empty":
            spark.createDataFrame([], schema.CLUB_DIVISION).write.parquet(table_path(folder, "club_division_prev"))
        previous = sorted(jobs.previous_division_map(spark, folder).collect())
        current = sorted(jobs.current_division_map(spark, folder).collect())
        assert previous == current, case
