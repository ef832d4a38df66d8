"""League, strength and recruitment rules as column expressions.

Each rule is an ordered list of tests where the first match wins, written as
a ``CASE WHEN`` chain so it stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutspark import config


def league_category(
    division: Column,
    categories: Mapping[str, Sequence[str]] = config.LEAGUE_CATEGORIES,
    other: str = config.OTHER_CATEGORY,
) -> Column:
    """The league category of a division code (exact, case-sensitive)."""
    expr = None
    for category, codes in categories.items():
        test = division.isin(list(codes))
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def _contains_any(c: Column, needles: Sequence[str]) -> Column:
    test = None
    for needle in needles:
        one = c.contains(needle)
        test = one if test is None else (test | one)
    return test


def division_rank(division: Column) -> Column:
    """Strength rank of a division value; lower is stronger.

    Case-sensitive substring rules, first match wins: unknown or stayed 99,
    ``Primeira Liga`` 1, ``Segunda Liga`` 2, ``Estrangeiro`` 1 (foreign and
    not-found clubs), ``Liga 3``/``Liga3`` 3, ``CP_`` 4, youth leagues 6,
    anything else (district leagues) 5.
    """
    return (
        F.when(division.isNull() | division.isin(config.UNKNOWN, config.STAYED), F.lit(99))
        .when(division.contains("Primeira Liga"), F.lit(1))
        .when(division.contains("Segunda Liga"), F.lit(2))
        .when(division.contains("Estrangeiro"), F.lit(1))
        .when(_contains_any(division, ("Liga 3", "Liga3")), F.lit(3))
        .when(division.contains("CP_"), F.lit(4))
        .when(_contains_any(division, ("Formação", "Sub23", "LigaRev", "sub19")), F.lit(6))
        .otherwise(F.lit(5))
        .cast("int")
    )


def origin_family(prev_division: Column, lowered: Column | None = None) -> Column:
    """Fold a previous-division value into one of nine origin families.

    ``lowered`` may carry ``lower(prev_division)`` computed once beforehand
    (a separate projection), since the rule tests it many times.
    """
    low = F.lower(prev_division) if lowered is None else lowered
    return (
        F.when(prev_division == F.lit(config.STAYED), F.lit("Ficou no Plantel"))
        .when(prev_division.isNull(), F.lit("Desconhecido"))
        .when(low.contains("desconhecido"), F.lit("Desconhecido"))
        .when(low.contains("primeira liga"), F.lit("Primeira Liga"))
        .when(low.contains("segunda liga"), F.lit("Segunda Liga"))
        .when(
            _contains_any(low, ("formação", "sub 19", "sub19", "juni", "sub 23", "sub23", "ligarev")),
            F.lit("Formação"),
        )
        .when(_contains_any(low, ("estrangeiro", "outras ligas")), F.lit("Estrangeiro"))
        .when(_contains_any(low, ("cp_", "cp ", "campeonato")), F.lit("Campeonato Portugal"))
        .when(_contains_any(low, ("liga 3", "liga3")), F.lit("Liga 3"))
        .otherwise(F.lit("Distritais"))
    )


def youth_side(prev_club: Column, uppered: Column | None = None) -> Column:
    """True when the upper-cased previous club contains a youth or reserve
    marker (plain substrings, spaces included).  ``uppered`` may carry
    ``upper(prev_club)`` computed once beforehand."""
    upper = F.upper(prev_club) if uppered is None else uppered
    return _contains_any(upper, config.YOUTH_MARKERS)


def blank(c: Column) -> Column:
    """Null, or nothing but white space."""
    return c.isNull() | (F.length(F.translate(c, " \t\n\r\f\u000b", "")) == F.lit(0))


def transfer_class(prev_club: Column, prev_division: Column, prev_rank: Column, current_rank: Column) -> Column:
    """Recruitment class of a squad member's move."""
    expr = F.when(prev_club == F.lit(config.STAYED), F.lit(config.CLASS_STAYED))
    for named in config.NAMED_ORIGIN_CLASSES:
        expr = expr.when(prev_division == F.lit(named), F.lit(named))
    return (
        expr.when(prev_rank < current_rank, F.lit(config.CLASS_FROM_HIGHER))
        .when(prev_rank > current_rank, F.lit(config.CLASS_FROM_LOWER))
        .otherwise(F.lit(config.CLASS_SAME_LEVEL))
    )


def coverage_tier(players_observed: Column) -> Column:
    """Map colour of a club by how many players were observed there."""
    expr = None
    for at_least, tier, _radius in config.COVERAGE_TIERS:
        test = players_observed >= F.lit(at_least)
        expr = F.when(test, F.lit(tier)) if expr is None else expr.when(test, F.lit(tier))
    return expr.otherwise(F.lit(config.COVERAGE_FALLBACK_TIER[0]))


def coverage_radius(players_observed: Column) -> Column:
    """Marker radius matching :func:`coverage_tier`."""
    expr = None
    for at_least, _tier, radius in config.COVERAGE_TIERS:
        test = players_observed >= F.lit(at_least)
        expr = F.when(test, F.lit(radius)) if expr is None else expr.when(test, F.lit(radius))
    return expr.otherwise(F.lit(config.COVERAGE_FALLBACK_TIER[1])).cast("int")
