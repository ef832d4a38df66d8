"""Nearest playing profiles against a brute-force search.  The rows are
made up for the test: crowded identical profiles, a lonely position,
outliers, and rows without minutes or position."""

from __future__ import annotations

import math
import random

from scoutspark.operators.similarity import _blocks, nearest_profiles

COLUMNS = "row_id BIGINT, field_position STRING, goals DOUBLE, mins DOUBLE, starts DOUBLE, games DOUBLE, team_time_pct DOUBLE"


def _rows():
    rng = random.Random(11)
    rows = []
    rid = 0
    for _ in range(40):  # one profile shared by many players
        rows.append((rid, "Defesa", 0.0, 900.0, 10.0, 10.0, 50.0)); rid += 1
    for _ in range(300):
        pos = rng.choice(["Defesa", "Médio", "Avançado"])
        games = float(rng.randint(5, 34))
        rows.append((rid, pos, float(rng.randint(0, 12)), float(rng.randint(1, 3000)), float(rng.randint(0, int(games))),
                     games, round(rng.uniform(0, 110), 1)))
        rid += 1
    rows += [
        (rid, "Guarda-Redes", 0.0, 90.0, 1.0, 5.0, 3.0),
        (rid + 1, "Guarda-Redes", 1.0, 10.0, 5.0, 5.0, 1.0),  # far outlier
        (rid + 2, "Guarda-Redes", 0.0, 0.0, 1.0, 5.0, 3.0),  # no minutes: left out
        (rid + 3, None, 1.0, 100.0, 1.0, 5.0, 3.0),  # no position: left out
        (rid + 4, "Avançado", 30.0, 2.0, 5.0, 5.0, 0.1),  # extreme scoring rate
    ]
    return rows


def _brute(rows, k):
    points = [
        (r[0], r[1], (r[2] * 90.0 / r[3], r[4] / r[5], r[6] / 100.0)) for r in rows if r[3] > 0 and r[1] is not None
    ]
    out = {}
    for rid, pos, p in points:
        others = sorted(
            (math.dist(p, q), oid) for oid, opos, q in points if opos == pos and oid != rid
        )[:k]
        out[rid] = [(oid, d) for d, oid in others]
    return out


def test_nearest_profiles_match_brute_force(spark):
    _check_against_brute_force(spark, _rows())


def test_neighbours_in_other_blocks_are_found(spark):
    _check_against_brute_force(spark, _rows(), block_sites=12)


def test_a_crowd_of_close_profiles_is_cut_into_blocks(spark):
    rng = random.Random(5)
    # 2,000 different profiles closer together than a thousandth, half of them without goals.
    sites = [("Médio", rng.choice([0.0, rng.random() / 1000]), rng.random() / 1000, rng.random() / 1000) for _ in range(2000)]
    blocks = _blocks(spark.createDataFrame(sites, "field_position STRING, px DOUBLE, py DOUBLE, pz DOUBLE"), 50)
    sizes = [r["count"] for r in blocks.groupBy("field_position", "block").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 50 and len(sizes) <= 80


def _check_against_brute_force(spark, rows, **options):
    got = {}
    for r in nearest_profiles(spark.createDataFrame(rows, COLUMNS), k=5, **options).collect():
        got.setdefault(r["row_id"], []).append((r["neighbor_rank"], r["neighbor_row_id"], r["distance"]))
    want = _brute(rows, 5)
    assert set(got) == {rid for rid, answer in want.items() if answer}
    for rid, answer in want.items():
        ranked = [(n, d) for _, n, d in sorted(got.get(rid, []))]
        assert [n for n, _ in ranked] == [n for n, _ in answer], rid
        assert all(abs(a - b) < 1e-12 for (_, a), (_, b) in zip(ranked, answer))
        assert [r for r, _, _ in sorted(got.get(rid, []))] == list(range(1, len(answer) + 1))
