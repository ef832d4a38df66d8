"""Hand-worked rows for the cleaning, age, rate, dedup, link and transfer
rules.  Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoutspark import config, schema
from scoutspark.functions import clean_stat, parse_birth_date
from scoutspark.operators import cleaning, dedup, market
from scoutspark.plans import scouting


def _raw(spark, rows):
    """Raw player lines from dicts; missing columns are null."""
    names = schema.RAW_PLAYERS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema.RAW_PLAYERS)


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12.0), (" 3", 3.0), ("1.5", 1.5), ("23.0", 23.0), ("+4", 4.0), ("-2", -2.0),
        ("1e2", 100.0), (".5", 0.5), ("NaN", 0.0), ("-", 0.0), ("", 0.0), ("n/a", 0.0),
        ("n/d", 0.0), ("1d", 0.0), ("inf", 0.0), (None, 0.0),
    ],
)
def test_stat_text_is_read_as_a_decimal_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(clean_stat("t")).first()[0] == value


@pytest.mark.parametrize(
    "mins, goals, expected",
    [(900, 4, 225.0), (900, 0, 0.0), (0, 0, 0.0), (901, 8, 112.62), (49, 40, 1.23)],
)
def test_minutes_per_goal_rounds_half_to_even(spark, mins, goals, expected):
    df = spark.createDataFrame([(float(mins), float(goals))], "mins DOUBLE, goals DOUBLE")
    assert cleaning.minutes_per_goal(df).first()["mins_per_goal"] == expected


@pytest.mark.parametrize(
    "stored, birth, expected",
    [
        ("19", "1990-01-01", 19),
        ("abc", "28-02-2004", 21),
        (None, "2004-02-29", 20),
        (None, "5/3/2004", 20),
        (None, "2004/03/05 00:00:00", 20),
        (None, "05-03-04", None),
        (None, "2004-02-30", None),
        (None, "2004-03-05T00:00", None),
        ("23.7", None, 23),
        (" 18 ", None, 18),
        (None, "", None),
        (None, None, None),
    ],
)
def test_age_from_stored_age_or_birth_date(spark, stored, birth, expected):
    df = spark.createDataFrame([(stored, birth)], "age STRING, birth_date_raw STRING")
    got = cleaning.resolve_age(df, dt.date(2025, 2, 28)).first()["age"]
    assert got == expected


def test_birth_date_keeps_only_real_dates(spark):
    df = spark.createDataFrame([("31/4/2001",), ("2001-4-30",), ("2001-04/30",)], "b STRING")
    got = [r[0] for r in df.select(parse_birth_date(F.col("b"))).collect()]
    assert got == [None, dt.date(2001, 4, 30), None]


def test_time_share_uses_every_line_and_dedup_keeps_the_best(spark):
    raw = _raw(
        spark,
        [
            {"row_id": 1, "player": "Ana", "club": "X", "games": "20", "mins": "1800"},
            {"row_id": 2, "player": "Ana", "club": "Y", "games": "21", "mins": "945"},
            {"row_id": 3, "player": "Bia", "club": "X", "games": "10", "mins": "450"},
            {"row_id": 4, "player": "Bia", "club": "Y", "games": "10", "mins": "450"},
            {"row_id": 5, "player": None, "club": None, "games": "8", "mins": "720"},
            {"row_id": 6, "player": None, "club": "Z", "games": "0", "mins": "0"},
        ],
    )
    got = {r["row_id"]: r["team_time_pct"] for r in scouting.prepare_players(raw).collect()}
    assert got == {2: 50.0, 3: 25.0, 5: 0.0}


def test_dedup_ties_fall_back_to_source_order(spark):
    df = spark.createDataFrame(
        [(7, "A", 5.0, 100.0), (3, "A", 5.0, 100.0), (9, "A", 5.0, 90.0), (1, "a", 1.0, 1.0)],
        "row_id BIGINT, player STRING, games DOUBLE, mins DOUBLE",
    )
    got = sorted(r["row_id"] for r in dedup.dedupe_players(df).collect())
    assert got == [1, 3]


def test_report_link_is_percent_encoded(spark):
    df = spark.createDataFrame(
        [(1, "Zé A/B", "X*~"), (-5, None, ""), (None, "P", None)], "player_id BIGINT, player STRING, club STRING"
    )
    rows = cleaning.add_links(df).collect()
    assert rows[0]["report_url"] == config.REPORT_URL_PREFIX + "Z%C3%A9%20A/B%20%5BX%2A~%5D"
    assert rows[0]["profile_url"] == config.PROFILE_URL_PREFIX + "1"
    assert rows[1]["report_url"] == config.REPORT_URL_PREFIX and rows[1]["profile_url"] is None
    assert rows[2]["report_url"] == config.REPORT_URL_PREFIX + "P" and rows[2]["profile_url"] is None


TRANSFERS = [
    # prev_club, previous-season division (None: club absent), prev_division, class, family
    ("Manutenção", None, "Manutenção", "Mantido no Plantel", "Ficou no Plantel"),
    ("Desconhecido", None, "Desconhecido", "Veio de Divisão Inferior", "Desconhecido"),
    ("Alpha [B]", None, "Formação", "Formação", "Formação"),
    ("Juncal", "Leiria", "Formação", "Formação", "Formação"),
    ("Alpha B", None, "Estrangeiro (Not Found: 'Alpha B')", "Veio de Divisão Superior", "Estrangeiro"),
    (None, None, "Estrangeiro (Not Found: 'None')", "Veio de Divisão Superior", "Estrangeiro"),
    ("Beta", "Primeira Liga", "Primeira Liga", "Primeira Liga", "Primeira Liga"),
    ("Gama", "Segunda Liga", "Segunda Liga", "Segunda Liga", "Segunda Liga"),
    ("Delta", "Estrangeiro", "Estrangeiro", "Estrangeiro", "Estrangeiro"),
    ("Zeta", "Liga3_SerieA", "Liga3_SerieA", "Veio de Divisão Superior", "Liga 3"),
    ("Eta", "CP_SerieB", "CP_SerieB", "Mesma Divisão", "Campeonato Portugal"),
    ("Teta", "National_I", "National_I", "Veio de Divisão Inferior", "Distritais"),
    ("Iota", "LigaRev_SerieSul", "LigaRev_SerieSul", "Veio de Divisão Inferior", "Formação"),
]


def test_transfers_into_a_national_series(spark):
    names = schema.MARKET.fieldNames()
    rows = []
    for i, (prev_club, _, _, _, _) in enumerate(TRANSFERS):
        values = {"row_id": i, "player": f"P{i}", "club": "Home", "division": "CP_SerieA", "prev_club": prev_club}
        rows.append(tuple(values.get(n) for n in names))
    squad = spark.createDataFrame(rows, schema.MARKET)
    prev_rows = [(100 + i, t[0], t[1]) for i, t in enumerate(TRANSFERS) if t[1] is not None]
    prev_rows.append((200, "Capa", None))
    previous = spark.createDataFrame(prev_rows, schema.CLUB_DIVISION)
    current = spark.createDataFrame([(1, "Home", "CP_SerieA")], schema.CLUB_DIVISION)
    got = {r["row_id"]: r for r in market.prepare_market(squad, current, previous).collect()}
    for i, (_, _, prev_division, klass, family) in enumerate(TRANSFERS):
        assert (got[i]["prev_division"], got[i]["transfer_class"], got[i]["origin_family"]) == (prev_division, klass, family)


def test_null_mapped_division_and_blank_current_division(spark):
    names = schema.MARKET.fieldNames()
    squad = spark.createDataFrame(
        [tuple({"row_id": 1, "club": "Home", "division": " ", "prev_club": "Capa"}.get(n) for n in names)],
        schema.MARKET,
    )
    previous = spark.createDataFrame([(1, "Capa", None)], schema.CLUB_DIVISION)
    current = spark.createDataFrame([(1, "Home", "Porto")], schema.CLUB_DIVISION)
    row = market.prepare_market(squad, current, previous).first()
    assert row["prev_division"] is None
    assert row["transfer_class"] == "Veio de Divisão Inferior"
    assert row["origin_family"] == "Desconhecido"
    assert row["division"] == " "


def test_excluded_divisions_leave_the_market(spark):
    names = schema.MARKET.fieldNames()
    rows = [
        tuple({"row_id": i, "club": "C", "division": d, "prev_club": "Manutenção"}.get(n) for n in names)
        for i, d in enumerate(["Copinha", "National1", "National_I", None])
    ]
    squad = spark.createDataFrame(rows, schema.MARKET)
    empty = spark.createDataFrame([], schema.CLUB_DIVISION)
    got = sorted(r["row_id"] for r in market.prepare_market(squad, empty, empty).collect())
    assert got == [2, 3]
