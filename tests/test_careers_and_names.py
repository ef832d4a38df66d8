"""People, near names and share ranges against brute-force answers, and the new
reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutspark import config, jobs, schema
from scoutspark.operators import asof, careers, names, nearby, ranges, standings
from scoutspark.operators.cleaning import conform_columns
from scoutspark.plans import ranking_pages
from scoutspark.sources.season_files import read_player_exports, read_squad_exports


def clean(name):
    return " ".join(part for part in unicodedata.normalize("NFC", name).lower().strip(" ").split(" ") if part)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_measuring_all_pairs(spark):
    draw = random.Random(8)
    word = lambda size: "".join(draw.choices("abé ", k=size))
    known = {"", "a", "ab", "b" * 400} | {word(draw.randint(0, 12)) for _ in range(150)}
    asked = {"", "é", "b" * 398, "b" * 403} | {word(draw.randint(0, 12)) for _ in range(150)}
    frame = lambda values, column: spark.createDataFrame([(v,) for v in sorted(values)], f"{column} string")
    for limit in (0, 1, 2):
        found = names.near_names(frame(asked, "name"), frame(known, "known"), limit).collect()
        expected = {(a, b, edits(a, b)) for a in asked for b in known if abs(len(a) - len(b)) <= limit and edits(a, b) <= limit}
        assert {tuple(row) for row in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_club_name_suggestions(spark, data_root, sample):
    base = str(data_root / sample)
    unknown = {r["prev_club"]: r["rows"] for r in jobs.unmapped_previous_clubs(spark, base).collect() if r["prev_club"] is not None}
    clubs = {r["club"]: r["division"] for r in jobs.previous_division_map(spark, base).collect()}
    cleaned = {club: clean(club) for club in clubs}
    expected = set()
    for name, rows in unknown.items():
        own = clean(name)
        near = {club: edits(own, other) for club, other in cleaned.items() if abs(len(own) - len(other)) <= 2}
        best = min(near.values(), default=3)
        if best <= 2:
            expected |= {(name, club, best, clubs[club], rows) for club, distance in near.items() if distance == best}
    assert {tuple(row) for row in jobs.club_name_suggestions(spark, base).collect()} == expected
    assert expected


def people(rows):
    """Person and number of lines per row, by merging groups that share a key."""
    group = {row[0]: row[0] for row in rows}
    first = {}
    for row_id, player_id, player, birth in rows:
        name = clean(player) if player else ""
        keys = [("id", player_id)] * (player_id is not None and player_id >= 0) + [("name", birth, name)] * bool(birth and name)
        for key in keys:
            a, b = sorted((group[row_id], group[first.setdefault(key, row_id)]))
            group = {k: a if v == b else v for k, v in group.items()}
    return {row: (person, sum(v == person for v in group.values())) for row, person in group.items()}


def test_identities_follow_chains_of_ids_and_names(spark):
    draw = random.Random(6)
    spellings = ["José Silva", "JOSÉ  SILVA", unicodedata.normalize("NFD", " José Silva"), "Rui", "rui ", "", "  ", None]
    day = lambda: draw.choice([None, dt.date(2001, 2, 3), dt.date(1999, 9, 9)])
    rows = [(i, draw.choice([None, -1, *range(60)]), draw.choice(spellings + [f"Player {i}"] * 9), day()) for i in range(200)]
    table = spark.createDataFrame(rows, "row_id long, player_id long, player string, birth_date date")
    found = careers.player_identities(table).collect()
    assert {row["row_id"]: (row["person_id"], row["lines"]) for row in found} == people(rows)
    assert len(found) == len(rows)


def test_identities_of_the_sample(spark, sample_dir):
    birth = {row["row_id"]: row["birth_date"] for row in jobs.player_age_resolution(spark, sample_dir).collect()}
    rows = [(r["row_id"], r["player_id"], r["player"], birth[r["row_id"]]) for r in jobs.raw_players(spark, sample_dir).collect()]
    found = jobs.player_identities(spark, sample_dir).collect()
    assert {row["row_id"]: (row["person_id"], row["lines"]) for row in found} == people(rows)


@pytest.mark.parametrize("rows, of", [(0, 7), (7, 7), (1, 3), (2, 11), (60, 80), (399, 400), (3, 90_000), (450_000, 1_000_000)])
def test_ranges_hold_the_stated_part_of_redraws(rows, of):
    low, high = ranges.redrawn_counts(rows, of)
    draws = np.random.default_rng(1).binomial(of, rows / of, 400_000)
    assert low <= rows <= high
    assert (draws < low).mean() <= 0.04 and (draws > high).mean() <= 0.04
    assert (draws <= low).mean() >= 0.01 and (draws >= high).mean() >= 0.01


def test_club_ranges_stand_beside_the_benchmark(spark, sample_dir):
    found = {tuple(row[c] for c in ("club", "breakdown", "category")): row for row in jobs.club_origin_ranges(spark, sample_dir).collect()}
    shares = jobs.origin_benchmark_all_clubs(spark, sample_dir).collect()
    of = lambda cohort: {(r["club"], r["breakdown"], r["category"]): r["pct"] for r in shares if r["cohort"] == cohort}
    own, league = of(config.COHORT_CLUBS), of(config.COHORT_LEAGUE)
    breakdowns = {key[:2] for key in league}
    assert {key: row["pct"] for key, row in found.items()} == pytest.approx(own)
    for key, row in found.items():
        assert row["league_pct"] == (pytest.approx(league.get(key, 0.0)) if key[:2] in breakdowns else None)
        assert 0 <= row["low"] <= row["pct"] + 1e-9 and row["pct"] - 1e-9 <= row["high"] <= 100


def test_neighbours_across_the_date_line_and_the_poles(spark):
    places = [("west", 0.0, -179.95), ("east", 0.0, 179.95), ("far", 0.0, 179.0), ("pole", 89.95, 10.0), ("behind", 89.95, -170.0),
              ("twice", 50.0, 50.0), ("twice", 0.0, 179.9)]
    table = spark.createDataFrame(places, "club string, lat double, lon double")
    found = {tuple(row) for row in nearby.neighbours(table, "club", 25.0).collect()}
    near = {("west", "east"), ("pole", "behind"), ("twice", "east"), ("twice", "west")}
    assert found == near | {(b, a) for a, b in near}


def test_the_latest_event_before_a_row(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    events = [("a", at(1), 1, "first"), ("a", at(1), 2, "tie"), ("a", at(5, 3), 3, "same day"), (None, at(1), 4, "no key"), ("a", None, 5, "no time")]
    rows = {1: ("a", at(1)), 2: ("a", at(1, 1)), 3: ("a", at(5, 3)), 4: ("a", at(5, 4)), 5: ("a", at(9)), 6: (None, at(9)), 7: ("b", at(9)), 8: ("a", None)}
    found = asof.latest_before(
        spark.createDataFrame([(i, *row) for i, row in rows.items()] + [(5, *rows[5])], "row_id int, k string, t timestamp"),
        spark.createDataFrame(events, "k string, t timestamp, n int, what string"), "k", "t", "n", ["what"],
    ).collect()
    expected = {1: None, 2: "tie", 3: "tie", 4: "same day", 5: "same day", 6: None, 7: None, 8: None}
    assert {row["row_id"]: row["what"] for row in found} == expected and len(found) == len(rows) + 1


def test_share_below_adds_up_over_blocks_of_values(spark, monkeypatch):
    monkeypatch.setattr(standings, "BLOCK", 3)
    draw = random.Random(2)
    rows = [(i, draw.choice("xxxy"), draw.randint(0, 20)) for i in range(80)] + [(80, "z", 1)]
    sizes = {g: sum(r[1] == g for r in rows) - 1 for g in "xyz"}
    table = spark.createDataFrame([(*r, sizes[r[1]]) for r in rows], "id int, g string, v int, peers int")
    found = {r["id"]: r["s"] for r in standings.share_below(table, ["g"], "v", "s").collect()}
    below = lambda r: sum(o[1] == r[1] and o[2] < r[2] for o in rows)
    assert found == {r[0]: 100.0 * below(r) / sizes[r[1]] if sizes[r[1]] else None for r in rows}


def test_pages_follow_each_other_without_ranking_again(spark, sample_dir, scratch_dir):
    ranking = ranking_pages.publish_ranking(jobs.selected_players(spark, sample_dir), os.path.join(scratch_dir, "ranking"))
    rows = sorted(map(tuple, jobs.top_scorers(spark, sample_dir).collect()))
    assert sorted(map(tuple, ranking.collect())) == rows
    index = sorted(map(tuple, ranking_pages.page_index(ranking).collect()))
    for page, size, first, _, last, goals in index:
        here = rows[50 * (page - 1) : 50 * page]
        assert (size, first, last) == (len(here), here[0][1], here[-1][1])
        after = ranking_pages.page_after(ranking, goals, last)
        assert [tuple(row) for row in after.collect()] == rows[50 * page : 50 * page + 50]
    assert ranking_pages.page_after(ranking, -1.0, 1).collect() == []


def test_exports_keep_text_and_map_their_headers(spark, scratch_dir):
    # made-up exports: quotes, line breaks, empty text and headers of both kinds
    csv, json = (os.path.join(scratch_dir, f"season.{kind}") for kind in ("csv", "json"))
    with open(csv, "w", encoding="utf-8", newline="") as file:
        file.write('row_id,Jogador,Unnamed: 2,Equipa,Posicao,Idade,J,Jogador_ID\n'
                   '1,"A ""B""\nC",junk,"",Médio,21, 3,7\n2, Zé\\ ,junk,,"x,y",,n/a,oops\n')
    with open(json, "w", encoding="utf-8") as file:
        file.write('{"row_id": 3, "Unnamed: 2": "D", "Posição": "", "Data Nascimento": "2001-01-01", "Unnamed: 13": "junk", "J": 4}\n')
    found = {row["row_id"]: row for row in read_player_exports(spark, [(csv, "csv"), (json, "json")]).collect()}
    picked = lambda row: tuple(row[c] for c in ("player", "club", "field_position", "age", "games", "player_id", "birth_date_raw"))
    assert picked(found[1]) == ('A "B"\nC', "", "Médio", "21", " 3", 7, None)
    assert picked(found[2]) == (" Zé\\ ", None, "x,y", None, "n/a", None, None)
    assert picked(found[3]) == ("D", None, "", None, "4", None, "2001-01-01")
    assert read_squad_exports(spark, []).schema == schema.MARKET
    with pytest.raises(ValueError, match="xlsx"):
        read_squad_exports(spark, [("squads.xlsx", "xlsx")])


def test_a_column_takes_its_preferred_header(spark):
    both = spark.createDataFrame([("A", "B", "X", 1)], "`Unnamed: 2` string, Jogador string, Equipa string, extra int")
    table = schema._schema(("player", schema.S), ("club", schema.S), ("age", schema.I))
    assert conform_columns(both, config.PLAYER_HEADERS, table).collect() == [("B", "X", None)]
    assert conform_columns(both.drop("Jogador"), config.PLAYER_HEADERS, table).collect() == [("A", "X", None)]
    assert conform_columns(both.withColumn("player", F.lit("C")), config.PLAYER_HEADERS, table).collect() == [("C", "X", None)]
