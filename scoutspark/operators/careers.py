"""Players followed over their lines of a season: people, totals and moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutspark.operators.cleaning import coerce_stats, minutes_per_goal
from scoutspark.operators.dedup import best_per_key
from scoutspark.operators.graph import component_labels
from scoutspark.operators.market import lookup
from scoutspark.operators.names import cleaned_name
from scoutspark.operators.ordering import with_positions


def known_id() -> Column:
    """The external id of a line, null where it is missing or negative."""
    return F.when(F.col("player_id") >= 0, F.col("player_id"))


def trimmed_club(club: str = "club") -> Column:
    return F.trim(F.col(club))


def player_identities(lines: DataFrame) -> DataFrame:
    """The person behind each line, named after the person's smallest row id.

    ``lines`` has ``row_id``, ``player_id``, ``player`` and ``birth_date``.
    Lines belong together if they share a valid external id, or both the birth
    date and the cleaned name; so do lines that others connect.

    Only the distinct pairs of an id and a name are connected, not the lines, and
    a person's lines are counted per key before persons are put together.
    """
    name = cleaned_name(F.col("player"))
    named = F.when(name != "", F.concat(F.lit("name "), F.col("birth_date").cast("string"), F.lit(" "), name))
    keyed = lines.select("row_id", F.concat(F.lit("id "), known_id().cast("string")).alias("id"), named.alias("name"))
    keyed = keyed.select("row_id", "id", "name", F.coalesce("id", "name").alias("key"))
    edges = keyed.where("id is not null and name is not null").select(F.col("id").alias("src"), F.col("name").alias("dst"))
    labels = component_labels(edges.distinct()).withColumnRenamed("node", "key")
    keys = keyed.where("key is not null").groupBy("key").agg(F.min("row_id").alias("first"), F.count("*").alias("lines"))
    keys = keys.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    people = keys.groupBy("component").agg(F.min("first").alias("person_id"), F.sum("lines").alias("lines"))
    people = keys.select("key", "component").join(people, "component")
    found = lookup(keyed.select("row_id", "key"), F.col("key"), people, "key", ["person_id", "lines"])
    return found.select(
        "row_id", F.coalesce("person_id", "row_id").alias("person_id"), F.coalesce("lines", F.lit(1)).alias("lines")
    )


def season_totals(lines: DataFrame) -> DataFrame:
    """Totals per player id over all clubs, from the latest line at each club.

    A line holds a player's totals at one club so far, so only the latest one of
    a club counts.  Name and club are those of the latest line of all.
    """
    valid = lines.where(F.col("player_id") >= 0).select(
        "row_id", "player_id", "player", "club", "games", "mins", "goals", "scraped_at", trimmed_club().alias("at_club")
    )
    counted = coerce_stats(best_per_key(valid, ["player_id", "at_club"], [F.col("scraped_at"), F.col("row_id")]))
    latest = F.max_by(F.struct("player", "club"), F.struct("scraped_at", "row_id"))
    totals = counted.groupBy("player_id").agg(
        latest.alias("latest"), F.count("*").alias("clubs"), *[F.sum(c).alias(c) for c in ("games", "mins", "goals")]
    )
    return minutes_per_goal(totals).select(
        "player_id", "latest.player", F.col("latest.club").alias("last_club"), "clubs", "games", "mins", "goals",
        "mins_per_goal",
    )


def in_season_moves(lines: DataFrame) -> DataFrame:
    """Every change of club between a player's lines, in the order they were scraped.

    A line that repeats an earlier one in everything but its id and time is left
    out first.  Lines are numbered per player by a distributed sort and each
    meets the one before it by number, so an id that many lines share is no
    burden for one task.
    """
    valid = lines.where((F.col("player_id") >= 0) & F.col("club").isNotNull())
    content = [c for c in lines.columns if c not in ("row_id", "scraped_at")]
    first = best_per_key(valid, content, [-F.unix_micros("scraped_at"), -F.col("row_id")])
    first = first.select("player_id", "club", "scraped_at", "row_id")
    order = [F.col("scraped_at").asc(), F.col("row_id").asc()]
    placed = with_positions(first, order, "place", ["player_id"])
    before = placed.select("player_id", (F.col("place") + 1).alias("place"), F.col("club").alias("from_club"))
    changed = placed.join(before, ["player_id", "place"]).where(trimmed_club() != trimmed_club("from_club"))
    moves = changed.select(
        "player_id", "from_club", F.col("club").alias("to_club"), F.col("scraped_at").alias("seen_at"), "place"
    )
    numbered = with_positions(moves, [F.col("place").asc()], "move", ["player_id"])
    return numbered.select("player_id", F.col("move").cast("int").alias("move"), "from_club", "to_club", "seen_at")
