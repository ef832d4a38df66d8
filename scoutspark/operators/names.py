"""Names compared despite spelling: cleaned names, and names a few edits apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with letters and accents joined (Unicode form NFC), which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def cleaned_name(name: Column) -> Column:
    """A name in Unicode form NFC and lower case, with single spaces inside and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(composed(name)), " +", " "))


def near_names(names: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """Pairs of ``name`` and ``known`` at most ``limit`` edits apart, with their ``distance``.

    ``names`` has a column ``name`` and ``known`` a column ``known``, both
    distinct and not null.  An edit inserts, deletes or replaces one character.

    A known name is cut into ``limit + 1`` pieces.  Edits can't reach all of
    them, so a near name holds one piece unchanged, shifted by ``limit`` places
    at most.  Names therefore meet on pieces and on the known name's length, and
    only those pairs are measured.  The number of pieces looked up doesn't
    depend on how long a name is.
    """
    pieces = F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("piece")
    edge = lambda piece: F.floor(F.col("length") * piece / (limit + 1)).cast("int")
    bounds = {"start": edge(F.col("piece")), "size": edge(F.col("piece") + 1) - edge(F.col("piece"))}
    key = lambda text, start: F.xxhash64("length", "piece", F.substring(text, start + 1, F.col("size")))

    index = known.select("known", F.length("known").alias("length"), pieces).withColumns(bounds)
    index = index.select("known", key(F.col("known"), F.col("start")).alias("key"))

    size = F.length("name")
    lengths = F.sequence(F.greatest(size - limit, F.lit(0)), size + limit)
    shifted = names.select("name", F.explode(lengths).alias("length")).select("*", pieces).withColumns(bounds)
    shifted = shifted.withColumn("place", F.explode(F.sequence(F.col("start") - limit, F.col("start") + limit)))
    inside = (F.col("place") >= 0) & (F.col("place") + F.col("size") <= size)
    probes = shifted.where(inside).select("name", key(F.col("name"), F.col("place")).alias("key")).distinct()

    pairs = probes.join(index, "key").select("name", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known", limit)).where("distance >= 0")


def name_suggestions(unknown: DataFrame, known: DataFrame, limit: int = 2) -> DataFrame:
    """For each unknown previous club, the known clubs with the nearest names.

    ``unknown`` has ``prev_club`` and ``rows``, ``known`` has ``club`` and
    ``division``; both have one row per name.  Names are compared cleaned; all
    clubs at the smallest distance are returned, if it is at most ``limit``.
    """
    asked = unknown.where(F.col("prev_club").isNotNull()).select("prev_club", "rows", cleaned_name(F.col("prev_club")).alias("name"))
    clubs = known.select(F.col("club").alias("suggested_club"), "division", cleaned_name(F.col("club")).alias("known"))
    near = near_names(asked.select("name").distinct(), clubs.select("known").distinct(), limit)
    smallest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    nearest = near.join(smallest, ["name", "distance"])
    return asked.join(nearest, "name").join(clubs, "known").select(
        "prev_club", "suggested_club", "distance", "division", "rows"
    )
