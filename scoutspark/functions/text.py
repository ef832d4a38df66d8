"""Text expressions: labels and link encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(c: Column) -> Column:
    """Percent-encode the UTF-8 bytes of a text, keeping ``A-Za-z0-9_.-~/``.

    ``url_encode`` is form encoding (space as ``+``, ``*`` kept, ``~`` and
    ``/`` escaped); four replacements turn it into path-style encoding.
    ``+`` only appears for spaces, because a literal plus is escaped first.
    """
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def report_text(player: Column, club: Column) -> Column:
    """``player [club]``, or the player alone when the club is null or empty.

    A null player counts as empty text.
    """
    name = F.coalesce(player, F.lit(""))
    return F.when(
        club.isNotNull() & (club != F.lit("")), F.concat(name, F.lit(" ["), club, F.lit("]"))
    ).otherwise(name)


def player_label(player: Column, club: Column) -> Column:
    """``player (club)``; null when either part is null."""
    return F.concat(player, F.lit(" ("), club, F.lit(")"))
