"""Laws the results must obey, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from scoutspark import config, jobs
from scoutspark.operators import cohorts, dedup, ordering
from scoutspark.operators.cleaning import coerce_stats


def test_shares_sum_to_one_hundred(spark, sample_dir):
    for df, keys in [
        (jobs.origin_benchmark(spark, sample_dir), ["cohort", "breakdown"]),
        (jobs.transfer_class_share(spark, sample_dir), ["cohort"]),
        (jobs.origin_family_share(spark, sample_dir), ["cohort"]),
        (jobs.division_transfer_flow(spark, sample_dir), ["division"]),
        (jobs.origin_benchmark_all_clubs(spark, sample_dir), ["club", "cohort", "breakdown"]),
    ]:
        totals = df.groupBy(*keys).agg(F.sum("pct").alias("t")).collect()
        assert totals and all(abs(r["t"] - 100.0) < 1e-9 for r in totals)


def test_dedup_is_idempotent_and_keeps_one_row_per_name(spark, sample_dir):
    once = jobs.dedupe_players(spark, sample_dir)
    twice = dedup.dedupe_players(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    raw = jobs.raw_players(spark, sample_dir)
    names = raw.select("player").distinct().count()
    assert once.count() == names


def test_reports_never_exceed_players_observed(spark, sample_dir):
    coverage = jobs.club_coverage(spark, sample_dir)
    assert coverage.where(F.col("reports_available") > F.col("players_observed")).count() == 0


def test_lookups_keep_the_row_count(spark, sample_dir):
    kept = jobs.market_kept(spark, sample_dir).count()
    assert jobs.resolve_previous_division(spark, sample_dir).count() == kept
    assert jobs.transfer_classification(spark, sample_dir).count() == kept
    classified = jobs.prepare_market(spark, sample_dir)
    stayed = classified.where(F.col("prev_club") == config.STAYED).count()
    assert classified.where(F.col("transfer_class") == config.CLASS_STAYED).count() == stayed


def test_positions_are_gap_free_and_independent_of_partitioning(spark, sample_dir):
    selection = jobs.selected_players(spark, sample_dir)
    order = (F.col("goals").desc(), F.col("row_id").asc())
    first = ordering.with_positions(selection, order).select("position", "row_id").collect()
    second = ordering.with_positions(selection.repartition(7), order, partitions=3).select("position", "row_id").collect()
    assert sorted(first) == sorted(second)
    assert sorted(r["position"] for r in first) == list(range(1, len(first) + 1))


def test_grouped_positions_restart_in_each_group(spark, sample_dir):
    facets = jobs.market_facets(spark, sample_dir)
    per_facet = facets.groupBy("facet").agg(F.count(F.lit(1)).alias("n"), F.max("ordinal").alias("m"), F.min("ordinal").alias("lo"))
    for row in per_facet.collect():
        assert row["lo"] == 1 and row["m"] == row["n"]


def test_cohorts_by_club_use_the_clubs_leagues(spark, sample_dir):
    classified = jobs.prepare_market(spark, sample_dir)
    club = classified.where(F.col("club").isNotNull() & F.col("division").isNotNull()).first()["club"]
    filters = config.MarketFilters(clubs=(club,))
    tagged = cohorts.comparison_cohorts(classified, filters)
    names = {r["cohort"] for r in tagged.select("cohort").distinct().collect()}
    assert names == {config.COHORT_CLUBS, config.COHORT_LEAGUE}
    selected = tagged.where(F.col("cohort") == config.COHORT_CLUBS).count()
    assert selected == classified.where(F.col("club") == club).count()
    peers = cohorts.league_peers(classified, [club]).count()
    assert tagged.where(F.col("cohort") == config.COHORT_LEAGUE).count() == peers


def test_stats_cleaning_never_leaves_nulls(spark, sample_dir):
    cleaned = coerce_stats(jobs.raw_players(spark, sample_dir))
    for c in config.STAT_COLUMNS:
        assert cleaned.where(F.col(c).isNull() | F.isnan(c)).count() == 0


def test_facets_see_only_the_filters_before_them(spark, sample_dir):
    from scoutspark.operators import facets
    from scoutspark.plans import scouting

    keyed = scouting.with_selection_keys(jobs.curated_players(spark, sample_dir))
    division = keyed.where(F.col("division").isNotNull()).first()["division"]
    chosen = config.ScoutingFilters(divisions=(division,))
    got = facets.scouting_facets(keyed, chosen)
    counts = {r["facet"]: r["count"] for r in got.groupBy("facet").count().collect()}
    assert counts["label"] == keyed.where(F.col("player_label").isNotNull()).select("player_label").distinct().count()
    assert counts["division"] == keyed.where(F.col("division").isNotNull()).select("division").distinct().count()
    in_division = keyed.where(F.col("division") == division)
    assert counts["club"] == in_division.where(F.col("club").isNotNull()).select("club").distinct().count()
    assert counts["position"] == in_division.where(F.col("field_position").isNotNull()).select("field_position").distinct().count()
