"""Column expressions shared by the operators.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation; none of them is a Python UDF.
"""

from scoutspark.functions.dates import age_on, parse_birth_date
from scoutspark.functions.numbers import (
    clean_stat,
    finite_or_zero,
    parse_decimal,
    round_half_even,
)
from scoutspark.functions.rules import (
    blank,
    coverage_radius,
    coverage_tier,
    division_rank,
    league_category,
    origin_family,
    transfer_class,
    youth_side,
)
from scoutspark.functions.text import percent_encode, player_label, report_text

__all__ = [
    "age_on", "parse_birth_date", "clean_stat", "finite_or_zero", "parse_decimal",
    "round_half_even", "coverage_radius", "coverage_tier", "division_rank",
    "league_category", "origin_family", "transfer_class", "youth_side", "blank", "percent_encode",
    "player_label", "report_text",
]
