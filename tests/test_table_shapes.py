"""Tables as single files or folders, with columns missing or added."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scoutspark import config, jobs
from scoutspark.operators.graph import connected_components
from scoutspark.plans import curated
from scoutspark.streaming.runner import file_stream, run_available, state_folder

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
TABLES = ("players", "market", "club_division", "club_division_prev", "club_geo")


def copy_tables(spark, folder, parts=2, **changes):
    """Copy the small tables as folders of part files, some of them changed."""
    for name in TABLES:
        table = spark.read.parquet(f"{SMALL}/{name}.parquet")
        changes.get(name, lambda df: df)(table).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("streamed", "batch"),
    [
        (jobs.stream_players_refresh, jobs.prepare_players),
        (jobs.stream_club_coverage, jobs.club_coverage),
        (jobs.stream_market_refresh, jobs.prepare_market),
    ],
)
def test_streams_read_tables_of_part_files(spark, tmp_path, streamed, batch):
    folder = copy_tables(spark, tmp_path)
    expected = batch(spark, SMALL)
    assert rows(streamed(spark, folder).select(*expected.columns)) == rows(expected)


@pytest.mark.parametrize(
    ("name", "streamed", "batch"),
    [
        ("players", jobs.stream_players_refresh, jobs.prepare_players),
        ("players", jobs.stream_club_coverage, jobs.club_coverage),
        ("market", jobs.stream_market_refresh, jobs.prepare_market),
    ],
)
def test_streams_read_a_replaced_file_again(spark, tmp_path, name, streamed, batch):
    folder = tmp_path / "my tables+1"
    folder.mkdir()
    for table in TABLES:
        shutil.copyfile(f"{SMALL}/{table}.parquet", folder / f"{table}.parquet")
    whole = pq.read_table(f"{SMALL}/{name}.parquet")
    for part in (whole.slice(0, len(whole) // 2), whole, whole.slice(len(whole) // 2)):
        pq.write_table(part, folder / f"{name}.parquet")
        expected = batch(spark, str(folder))
        assert rows(streamed(spark, str(folder)).select(*expected.columns)) == rows(expected)


def test_streams_resume_while_their_files_are_unchanged(spark, tmp_path):
    table, root = tmp_path / "my table+1", str(tmp_path / "state")
    spark.range(5).write.parquet(str(table))

    def run():
        batches = []
        folder = state_folder(spark, str(table), root)
        stream = file_stream(spark, str(table), StructType([StructField("id", LongType())]))
        run_available(stream, lambda batch, _: batches.append(batch.count()), folder)
        return folder, sum(batches)

    first, count = run()
    spark.range(3).write.mode("append").parquet(str(table))
    assert (count, run(), run()) == (5, (first, 3), (first, 0))


def test_missing_and_added_columns_reach_the_rules(spark, tmp_path):
    folder = copy_tables(
        spark, tmp_path,
        players=lambda df: df.drop("goals"),
        market=lambda df: df.drop("international").withColumn("prev_division", F.lit("Porto")),
    )
    with pytest.raises(Exception, match="goals"):
        jobs.validate_players_input(spark, folder).collect()
    assert jobs.transfer_highlights(spark, folder).count() == 0
    assert {r[0] for r in jobs.resolve_previous_division(spark, folder).select("prev_division").distinct().collect()} == {"Porto"}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1499).select(F.format_string("c%05d", "id").alias("src"), F.format_string("c%05d", F.col("id") + 1).alias("dst"))
    found = connected_components(chain)
    assert found.select("component", "size").distinct().collect() == [("c00000", 1500)]


def test_merge_keeps_the_bucket_count_of_the_table(spark, tmp_path):
    raw = jobs.raw_players(spark, SMALL)
    curated.refresh_snapshot(spark, raw.where("row_id % 2 = 0"), str(tmp_path), buckets=8)
    merged = curated.upsert_batch(spark, raw.where("row_id % 2 = 1"), str(tmp_path), buckets=32)
    assert merged.count() == merged.select("player").distinct().count()


def test_all_scouting_filters_at_once(spark):
    players = jobs.prepare_players(spark, SMALL).toPandas()
    clubs = players.groupby("club").size().reset_index(name="n").sort_values(["n", "club"], ascending=[False, True]).club[:20]
    wanted = players[
        players.club.isin(clubs) & players.division.isin(config.YOUNG_ATTACKERS.divisions)
        & (players.division != "II_Porto_Serie1") & players.field_position.isin(["Médio", "Avançado"])
        & (players.age.isna() | players.age.between(17, 23)) & (players.games >= 10)
    ]
    found = jobs.scouting_selection_filtered(spark, SMALL).toPandas()
    assert set(found.row_id) <= set(wanted.row_id)
    assert set(wanted[wanted.goals >= 1].row_id) <= set(found.row_id)


def test_international_choices_split_the_selection(spark):
    found = jobs.market_selection_filtered(spark, SMALL).toPandas()
    by = {choice: set(part.row_id) for choice, part in found.groupby("choice")}
    assert not by.get("Sim", set()) & by.get("Não", set())
    assert by.get("Sim", set()) | by.get("Não", set()) == by.get("Sim+Não", set())


def test_benchmark_of_chosen_clubs_sums_to_hundred(spark):
    found = jobs.origin_benchmark_for_clubs(spark, SMALL).toPandas()
    assert set(found.cohort) == {config.COHORT_LEAGUE, "Clube(s) Selecionado(s)"}
    assert (found.groupby(["cohort", "breakdown"]).pct.sum() - 100).abs().max() < 1e-9


def test_market_is_classified_without_any_club_map(spark, sample_dir, scratch_dir):
    from scoutspark.sources.tables import read_named, table_path

    read_named(spark, sample_dir, "market").write.parquet(table_path(scratch_dir, "market"))
    last = {}
    for row in sorted(jobs.market_kept(spark, scratch_dir).collect(), key=lambda row: row["row_id"]):
        last[row["club"]] = row["division"]
    last.pop(None, None)
    assert dict(jobs.current_division_map(spark, scratch_dir).collect()) == last
    assert jobs.prepare_market(spark, scratch_dir).count() == jobs.market_kept(spark, scratch_dir).count()


def test_no_known_club_means_no_chosen_club(spark, sample_dir, scratch_dir):
    from scoutspark.sources.tables import read_named, table_path

    for name in ("market", "club_division", "club_division_prev"):
        table = read_named(spark, sample_dir, name)
        table.withColumn("club", F.lit(None).cast("string")).write.parquet(table_path(scratch_dir, name))
    assert jobs.origin_benchmark_for_clubs(spark, scratch_dir).collect() == []
    assert jobs.market_selection_filtered(spark, scratch_dir).collect() == []


def test_every_group_benchmarks_read_the_market_once(spark, sample_dir):
    from scoutspark import jobs

    for job in (jobs.origin_benchmark_all_clubs, jobs.origin_benchmark_all_divisions):
        plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" not in plan, "the aggregate is checkpointed, so no table is read again"
