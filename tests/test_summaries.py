"""Summaries and quality reports on rows made up for the test, with results
worked out by hand."""

from __future__ import annotations

from scoutspark.operators import cohorts, quality, summaries


def rows(frame, *keys):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: tuple(str(r[i]) for i in keys or (0,)))


def test_headline_kpis_skip_unknown_ages(spark):
    players = spark.createDataFrame([(3.0, 20), (5.0, None), (0.0, 23)], "goals DOUBLE, age INT")
    assert rows(summaries.headline_kpis(players)) == [(3, 5.0, 21.5, 8.0)]
    assert rows(summaries.headline_kpis(players.limit(0))) == [(0, None, None, 0.0)]
    assert rows(summaries.age_bounds(players)) == [(2, 20, 23)]


def test_club_squad_summary(spark):
    data = [("A", 10.0, 900.0, 2.0, 50.0), ("A", 4.0, 90.0, 0.0, 5.0), ("B", 1.0, 0.0, 0.0, 0.0), (None, 9.0, 9.0, 9.0, 9.0)]
    players = spark.createDataFrame(data, "club STRING, games DOUBLE, mins DOUBLE, goals DOUBLE, team_time_pct DOUBLE")
    assert rows(summaries.club_squad_summary(players)) == [("A", 2, 10.0, 990.0, 2.0, 27.5), ("B", 1, 1.0, 0.0, 0.0, 0.0)]


def test_club_age_profile_has_no_share_without_ages(spark):
    players = spark.createDataFrame([("A", 19), ("A", 23), ("A", None), ("B", None)], "club STRING, age INT")
    assert rows(summaries.club_age_profile(players)) == [("A", 3, 2, 21.0, 1, 50.0), ("B", 1, 0, None, 0, None)]


def test_shares_of_a_division_include_null_types(spark):
    data = [("D", "loan"), ("D", None), ("D", None), ("D", "free"), (None, "loan"), ("E", "loan")]
    market = spark.createDataFrame(data, "division STRING, transfer_type STRING")
    assert rows(summaries.transfer_type_mix(market), 0, 1) == [
        ("D", None, 2, 50.0), ("D", "free", 1, 25.0), ("D", "loan", 1, 25.0), ("E", "loan", 1, 100.0),
    ]


def test_feeder_clubs_leave_out_sentinels_and_break_ties_by_name(spark):
    data = [("D", c) for c in ("X", "X", "B", "A", "Manutenção", "Manutenção", "Desconhecido", None)] + [(None, "X")]
    market = spark.createDataFrame(data, "division STRING, prev_club STRING")
    assert rows(summaries.feeder_clubs_per_division(market, 2), 1) == [("D", 1, "X", 2), ("D", 2, "A", 1)]


def test_league_peers_share_a_division_with_a_busy_club(spark):
    data = [(1, "A", "D"), (2, "A", "E"), (3, "B", "E"), (4, "C", "F"), (5, "A", None), (6, None, "D")]
    market = spark.createDataFrame(data, "row_id BIGINT, club STRING, division STRING")
    found = cohorts.league_peers(market, cohorts.busiest_clubs(market, 1))
    assert sorted(r["row_id"] for r in found.collect()) == [1, 2, 3, 6]


def test_namesakes_need_two_valid_ids(spark):
    data = [("Ana", 1, "A"), ("Ana", 2, "A"), ("Ana", None, "B"), ("Rui", 3, "A"), ("Rui", -1, "B"), (None, 4, "A"), (None, 5, "A")]
    raw = spark.createDataFrame(data, "player STRING, player_id BIGINT, club STRING")
    assert rows(quality.namesake_collisions(raw)) == [("Ana", 3, 2, 2)]


def test_repeated_lines_compare_all_but_id_and_time(spark):
    data = [(1, "Ana", "A", None, 5), (2, "Ana", "A", None, 5), (3, "Ana", "A", None, 9), (4, "Rui", "A", "x", 5), (5, "Rui", "A", "y", 5)]
    raw = spark.createDataFrame(data, "row_id BIGINT, player STRING, club STRING, division STRING, scraped_at BIGINT")
    assert rows(quality.repeated_stat_lines(raw)) == [(1, 3, "Ana", "A", False)]


def test_map_conflicts_name_the_last_row(spark):
    current = spark.createDataFrame([(1, "A", "D"), (2, "A", "E"), (3, "B", "D")], "row_id BIGINT, club STRING, division STRING")
    previous = spark.createDataFrame([(1, "B", "D"), (2, "B", "D")], "row_id BIGINT, club STRING, division STRING")
    assert rows(quality.club_map_conflicts(current, previous)) == [("current", "A", 2, 2, "E"), ("previous", "B", 2, 1, "D")]


def test_reconciliation_keeps_both_sides(spark):
    players = spark.createDataFrame([("Ana", "A"), ("Ana", "A"), ("Rui", "B"), (None, "B")], "player STRING, club STRING")
    market = spark.createDataFrame([("Ana", "A"), ("Eva", "C"), ("Eva", None)], "player STRING, club STRING")
    assert rows(quality.market_scouting_reconcile(players, market)) == [
        ("Ana", "A", 2, 1), ("Eva", "C", 0, 1), ("Rui", "B", 1, 0),
    ]


def test_club_movements_follow_the_level(spark):
    current = spark.createDataFrame([("A", "CP_SerieA"), ("B", "Porto"), ("C", "Braga"), ("D", None), ("E", "Porto")], "club STRING, division STRING")
    previous = spark.createDataFrame([("A", "Porto"), ("B", "Liga3_SerieA"), ("C", "Porto"), ("D", "Porto"), ("E", "Porto")], "club STRING, division STRING")
    assert rows(quality.promoted_relegated_clubs(current, previous)) == [
        ("A", "Porto", "CP_SerieA", 5, 4, "up"), ("B", "Liga3_SerieA", "Porto", 3, 5, "down"), ("C", "Porto", "Braga", 5, 5, "level"),
    ]
