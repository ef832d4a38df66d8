"""Physical plans: no Python in the row path, no cartesian products, pruned
scans, partial aggregation and trimmed top-k windows."""

from __future__ import annotations

import pytest

from scoutspark import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["prepare_players", "scouting_selection", "club_coverage", "prepare_market", "origin_benchmark",
     "origin_benchmark_all_clubs", "market_scouting_reconcile", "division_summary"],
)
def test_no_python_udf_or_cartesian_product(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_curation_reads_only_needed_columns(spark, sample_dir):
    plan = _plan(jobs.prepare_players(spark, sample_dir))
    assert "scraped_at" not in plan and "club_id" not in plan


def test_dedup_trims_each_key_before_the_shuffle(spark, sample_dir):
    plan = _plan(jobs.dedupe_players(spark, sample_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_k_per_division_is_trimmed_before_the_shuffle(spark, sample_dir):
    plan = _plan(jobs.young_top_minutes(spark, sample_dir))
    assert "WindowGroupLimit" in plan


def test_transfer_flow_looks_up_previous_clubs_only(spark, sample_dir):
    plan = jobs.division_transfer_flow(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_feeder_clubs_need_no_lookup(spark, sample_dir):
    plan = jobs.feeder_clubs_per_division(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " not in plan
