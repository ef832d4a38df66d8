"""Graph jobs against brute-force answers, sketches against exact counts,
and the age model against a mean-age baseline on held-out rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from scoutspark import jobs
from scoutspark.operators import approx, graph, imputation

# made-up club network: two components, a hub, a chain and a self-free pair
EDGES = [
    ("A", "B", 2), ("B", "C", 1), ("C", "D", 1), ("D", "E", 3), ("E", "F", 1), ("Hub", "A", 1),
    ("Hub", "C", 4), ("G", "H", 1), ("H", "I", 2), ("J", "I", 1), ("Zed", "Alpha", 1),
]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src STRING, dst STRING, weight BIGINT")


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in EDGES:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b, _ in EDGES for n in (a, b)}
    want = {n: find(n) for n in nodes}
    sizes = {root: sum(1 for v in want.values() if v == root) for root in set(want.values())}
    got = {r["club"]: (r["component"], r["size"]) for r in graph.connected_components(_edges(spark)).collect()}
    assert got == {n: (want[n], sizes[want[n]]) for n in nodes}


def test_feeder_rank_matches_dense_power_iteration(spark):
    nodes = sorted({n for a, b, _ in EDGES for n in (a, b)})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    matrix = np.zeros((n, n))
    for a, b, w in EDGES:
        matrix[index[b], index[a]] += w
        out[index[a]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = matrix @ np.divide(score, out, out=np.zeros(n), where=out > 0)
        dangling = score[out == 0].sum()
        score = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r["club"]: r["score"] for r in graph.feeder_rank(_edges(spark)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in index.items():
        assert abs(got[name] - score[i]) < 1e-9


def test_network_jobs_run_on_the_sample(spark, sample_dir):
    components = jobs.transfer_network_components(spark, sample_dir)
    assert components.where(F.col("component") > F.col("club")).count() == 0
    ranks = jobs.feeder_club_rank(spark, sample_dir)
    assert abs(ranks.agg(F.sum("score")).first()[0] - 1.0) < 1e-6


def test_distinct_estimates_are_within_five_percent(spark, data_root):
    raw = jobs.raw_players(spark, str(data_root / "sf0.01"))
    est = approx.approx_players_per_division(raw)
    exact = raw.where(F.col("division").isNotNull()).groupBy("division").agg(F.countDistinct("player_id").alias("exact"))
    for row in est.join(exact, "division").collect():
        assert abs(row["distinct_players"] - row["exact"]) <= 0.05 * row["exact"]


def test_quantiles_fall_within_the_rank_tolerance(spark, sample_dir):
    players = jobs.curated_players(spark, sample_dir)
    got = {r["division"]: r for r in approx.approx_minutes_quantiles(players).collect()}
    by_division = {}
    for r in players.where(F.col("division").isNotNull()).select("division", "mins").collect():
        by_division.setdefault(r["division"], []).append(r["mins"])
    for division, values in by_division.items():
        values.sort()
        n = len(values)
        for q, column in ((0.5, "median_mins"), (0.9, "p90_mins")):
            positions = [i + 1 for i, v in enumerate(values) if v == got[division][column]]
            target = q * n
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions), (division, column)


def test_frequent_previous_clubs_include_the_hot_value(spark, sample_dir):
    got = {r["prev_club"]: r for r in jobs.approx_frequent_previous_clubs(spark, sample_dir).collect()}
    assert "Manutenção" in got
    assert all(r["share"] >= 1.0 for r in got.values())


def test_age_model_beats_the_mean_on_held_out_rows(spark):
    # made-up lines whose age follows division and minutes
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        division = rng.choice(["Sub23-SerieNorte", "II_sub19-SerieA", "CP_SerieA", "Porto"])
        base = {"Sub23-SerieNorte": 21, "II_sub19-SerieA": 17, "CP_SerieA": 27, "Porto": 25}[division]
        mins = float(rng.randint(0, 3000))
        age = base + int(mins / 1000) + rng.choice([-1, 0, 1])
        known = i % 10 != 0
        rows.append((i, f"P{i}", "C", division, rng.choice(["Defesa", "Médio", None]), age if known else None,
                     float(rng.randint(1, 34)), mins, float(rng.randint(0, 9)), 0.0, 0.0, 0.0, 0.0, 0.0))
    lines = spark.createDataFrame(
        rows,
        "row_id BIGINT, player STRING, club STRING, division STRING, field_position STRING, age INT, games DOUBLE, "
        "mins DOUBLE, goals DOUBLE, starts DOUBLE, sub_apps DOUBLE, yellows DOUBLE, team_time_pct DOUBLE, "
        "mins_per_goal DOUBLE",
    )
    estimates = imputation.impute_ages(lines)
    first = estimates.first()
    assert estimates.count() == 150
    assert first["model_mae"] < 0.6 * first["baseline_mae"]
