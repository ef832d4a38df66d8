"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, with surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Characters a decimal number may contain, white space included.
DECIMAL_CHARACTERS = "0123456789+-.eE \t\n\r\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """The double a text holds, or null when it is not a decimal number
    (``DECIMAL_PATTERN``).

    Spark's own string-to-double cast accepts more than decimal notation:
    ``NaN``, ``Infinity``, hexadecimal and a ``d``/``f`` suffix.  Every one
    of those needs a character outside ``DECIMAL_CHARACTERS``, so a text
    made only of those characters that the cast reads is exactly a decimal
    number.  Two cheap character and cast steps replace a regular
    expression on the hot path.
    """
    text = _col(c)
    only_decimal_characters = F.translate(text, DECIMAL_CHARACTERS, "") == F.lit("")
    return F.when(only_decimal_characters, text.try_cast("double"))


def clean_stat(c: Column | str) -> Column:
    """A stat read as a number; null and unreadable text become 0."""
    return F.coalesce(parse_decimal(c), F.lit(0.0))


def finite_or_zero(c: Column) -> Column:
    """0 for null, NaN and infinite values, else the value."""
    return (
        F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0))
        .otherwise(c)
    )


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (on doubles)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
