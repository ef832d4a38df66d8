"""What lies within a distance on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance over the surface between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def neighbours(places: DataFrame, key: str, within_km: float) -> DataFrame:
    """Pairs of different keys (``key``, ``other``) with places at most ``within_km`` apart.

    ``places`` has ``key``, ``lat`` and ``lon``; a key may have several places.
    The globe stands in a grid of cubes with edges of that length, so places
    within reach lie in the same cube or one beside it, at the poles and across
    the date line too.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    cell = lambda x: F.floor(x * EARTH_RADIUS_KM / within_km)
    placed = places.select(key, "lat", "lon").distinct().withColumns({
        "x": cell(F.cos(lat) * F.cos(lon)), "y": cell(F.cos(lat) * F.sin(lon)), "z": cell(F.sin(lat)),
    })
    around = placed.toDF("other", "other_lat", "other_lon", "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = placed.join(around, ["x", "y", "z"]).where((F.col(key) != F.col("other")) & (distance <= within_km))
    return pairs.select(key, "other").distinct()


def nearby_scouting(coverage: DataFrame, within_km: float = 25.0) -> DataFrame:
    """Per located club, the players and reports within reach of a trip to it.

    ``coverage`` is the club coverage table.  Places off the globe are left out,
    and a club with several places counts once, at whichever is nearer.
    """
    located = coverage.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    clubs = located.select("club", "players_observed", "reports_available").distinct()
    near = neighbours(located, "club", within_km)
    others = clubs.toDF("other", "players_observed", "reports_available")
    around = near.join(others, "other").select("club", F.lit(1).alias("near"), "players_observed", "reports_available")
    own = clubs.select("club", F.lit(0).alias("near"), "players_observed", "reports_available")
    return own.unionByName(around).groupBy("club").agg(
        F.sum("near").alias("nearby_clubs"),
        F.sum("players_observed").alias("players"),
        F.sum("reports_available").alias("reports"),
    )
