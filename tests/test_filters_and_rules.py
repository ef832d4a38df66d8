"""Filters, league categories, market selection and cohort naming on rows
made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoutspark import config, schema
from scoutspark.functions import division_rank, league_category, origin_family
from scoutspark.operators import cohorts, filters, quality


def test_league_category_is_exact(spark):
    rows = [("CP_SerieA",), ("Porto",), ("II_Porto_Serie3",), ("II_sub19-SerieD",), ("National_I",),
            ("National1",), (" ",), ("cp_seriea",), (None,)]
    df = spark.createDataFrame(rows, "division STRING")
    got = [r[0] for r in df.select(league_category(F.col("division"))).collect()]
    assert got == ["Liga Nacional", "1ª Divisão Distrital", "2ª Divisão Distrital", "Ligas Formação",
                   "Estrangeiro", "Outro", "Outro", "Outro", "Outro"]


def test_rank_and_family_rules_take_the_first_match(spark):
    rows = [("Primeira Liga Sub23",), ("Liga3_SerieA",), ("CP_Sub23",), ("Estrangeiro (Not Found: 'X')",),
            ("Campeonato de Portugal",), ("juniores A",), (None,), ("Manutenção",), ("Desconhecido",)]
    df = spark.createDataFrame(rows, "d STRING")
    got = [(r[0], r[1]) for r in df.select(division_rank(F.col("d")), origin_family(F.col("d"))).collect()]
    assert got == [(1, "Primeira Liga"), (3, "Liga 3"), (4, "Formação"), (1, "Estrangeiro"),
                   (5, "Campeonato Portugal"), (5, "Formação"), (99, "Desconhecido"), (99, "Ficou no Plantel"),
                   (99, "Desconhecido")]


def _squad(spark):
    names = schema.MARKET_CLASSIFIED.fieldNames()
    data = [
        {"row_id": 1, "club": "A", "division": "CP_SerieA", "international": "Não", "top_academy": "Não",
         "origin_family": "Distritais", "transfer_class": "Mesma Divisão", "prev_division": "Porto"},
        {"row_id": 2, "club": "B", "division": "CP_SerieA", "international": "Sub-19", "top_academy": "Academia X",
         "origin_family": "Formação", "transfer_class": "Formação", "prev_division": "Formação"},
        {"row_id": 3, "club": "C", "division": "Porto", "international": None, "top_academy": None,
         "origin_family": "Estrangeiro", "transfer_class": "Estrangeiro", "prev_division": None},
        {"row_id": 4, "club": None, "division": None, "international": "Não", "top_academy": "Academia X",
         "origin_family": "Desconhecido", "transfer_class": "Veio de Divisão Inferior", "prev_division": None},
    ]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in data], schema.MARKET_CLASSIFIED)


@pytest.mark.parametrize(
    "choice, expected",
    [((), [1, 2, 3, 4]), (("Sim",), [2, 3]), (("Não",), [1, 4]), (("Sim", "Não"), [1, 2, 3, 4])],
)
def test_international_history_filter(spark, choice, expected):
    got = filters.filter_international(_squad(spark), choice)
    assert sorted(r["row_id"] for r in got.collect()) == expected


def test_market_selection_combines_lists_and_drops_nulls(spark):
    chosen = config.MarketFilters(divisions=("CP_SerieA", "Porto"), academies=("Academia X",))
    got = cohorts.market_selection(_squad(spark), chosen)
    assert [r["row_id"] for r in got.collect()] == [2]


def test_highlights_count_nulls_as_not_no(spark):
    got = filters.filter_pedigree(_squad(spark))
    assert sorted(r["row_id"] for r in got.collect()) == [2, 3, 4]
    without = filters.filter_pedigree(_squad(spark).drop("international"))
    assert without.count() == 0


def test_cohort_names_follow_the_active_filters(spark):
    squad = _squad(spark)
    by_division = cohorts.comparison_cohorts(squad, config.MarketFilters(divisions=("CP_SerieA",)))
    counts = {r["cohort"]: r["count"] for r in by_division.groupBy("cohort").count().collect()}
    assert counts == {config.COHORT_DIVISIONS: 2, config.COHORT_NATIONAL: 4}
    by_club = cohorts.comparison_cohorts(squad, config.MarketFilters(clubs=("C",)))
    counts = {r["cohort"]: r["count"] for r in by_club.groupBy("cohort").count().collect()}
    assert counts == {config.COHORT_CLUBS: 1, config.COHORT_LEAGUE: 1}
    unfiltered = cohorts.comparison_cohorts(squad)
    assert {r["cohort"] for r in unfiltered.collect()} == {config.COHORT_NATIONAL}


def test_age_range_keeps_unknown_ages(spark):
    df = spark.createDataFrame([(1, 17), (2, 25), (3, None)], "row_id BIGINT, age INT")
    got = filters.filter_age_range(df, (16, 20))
    assert sorted(r["row_id"] for r in got.collect()) == [1, 3]
    assert filters.filter_under_age(df).count() == 1


def test_validation_fails_without_required_columns(spark):
    raw = spark.createDataFrame([], schema.RAW_PLAYERS).drop("goals")
    with pytest.raises(quality.MissingColumnsError):
        quality.validate_players_input(raw)
