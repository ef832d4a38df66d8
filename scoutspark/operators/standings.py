"""Where players stand: among their peers, and month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutspark.operators.dedup import best_per_key
from scoutspark.operators.filters import filter_min
from scoutspark.operators.ordering import with_positions
from scoutspark.session import checkpoint_root


#: Distinct values whose counts one task adds up.
BLOCK = 10_000


def share_below(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Add the percentage of the other rows of its group that have a lower ``value``.

    Null for a row alone in its group.  ``df`` holds ``peers``, the number of
    other rows.  Groups are few and large, so equal values are counted first and
    the counts are ranked by a distributed sort, not by a window over a group.
    """
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_rows"))
    placed = with_positions(counts, [F.col(value).asc()], "_place", group)
    # Sums within blocks of values, then over the few blocks before each one.
    block = F.floor((F.col("_place") - 1) / BLOCK)
    placed = placed.withColumn("_block", block)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*group, "_block").agg(F.sum("_rows").alias("_sum"))
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before(*group).orderBy("_block")), F.lit(0))).drop("_sum")
    inside = F.coalesce(F.sum("_rows").over(before(*group, "_block").orderBy("_place")), F.lit(0))
    lower = placed.withColumn("_inside", inside).join(blocks, [*group, "_block"]).select(
        *group, value, (F.col("_offset") + F.col("_inside")).alias("_lower")
    )
    share = F.when(F.col("peers") > 0, 100.0 * F.col("_lower") / F.col("peers"))
    return df.join(lower, [*group, value]).withColumn(name, share).drop("_lower")


def peer_standing(selection: DataFrame) -> DataFrame:
    """Scoring rate and playing time of each selected player among the peers.

    Peers are the other selected players with minutes who share the position
    and the league category.
    """
    group = ["field_position", "league_category"]
    played = selection.where((F.col("mins") > 0) & F.col("field_position").isNotNull())
    rates = played.select("row_id", *group, (F.col("goals") * 90 / F.col("mins")).alias("goals_per_90"), "team_time_pct")
    sizes = rates.groupBy(*group).agg((F.count("*") - 1).alias("peers"))
    rated = rates.join(sizes, group)
    rated = share_below(rated, group, "goals_per_90", "goals_standing")
    rated = share_below(rated, group, "team_time_pct", "time_standing")
    return rated.select("row_id", *group, "peers", "goals_per_90", "goals_standing", "time_standing")


def month_of(time: str) -> Column:
    return F.trunc(time, "month")


def monthly_rankings(lines: DataFrame, first_month: str, months: int, min_games: float) -> DataFrame:
    """The scoring ranking as it stood at the end of each month.

    ``lines`` are stat lines with numeric games, minutes and goals.  A month's
    ranking knows only the lines scraped before the month ended, and keeps one
    line per name as the curated players do.  Each name's best line of a month is
    found first; a line then stands until a month brings a better one.
    """
    start = F.lit(first_month).cast("date")
    month = F.greatest(month_of("scraped_at"), start)
    known = lines.where(month < F.add_months(start, months)).withColumn("month", month)
    rank = [F.col("games"), F.col("mins"), -F.col("row_id")]
    best = best_per_key(known, ["player", "month"], rank)
    seen = Window.partitionBy("player").orderBy("month")
    line = F.struct(F.col("games"), F.col("mins"), (-F.col("row_id")).alias("order"), "row_id", "club", "goals")
    standing = best.select(
        "player", "month", F.max(line).over(seen).alias("line"), F.lead("month").over(seen).alias("next_month")
    )
    last = F.add_months(F.coalesce("next_month", F.add_months(start, months)), -1)
    ranked = filter_min(standing.select("player", "month", last.alias("last"), "line.*"), "games", min_games)
    # One row per player with the lines that stood and their months.  The rankings
    # hold a player once a month, so they are made of numbers only; the texts join
    # them at the end.
    checkpoint_root(lines.sparkSession)
    players = ranked.groupBy("player").agg(F.collect_list(F.struct("month", "last", "row_id", "club", "goals")).alias("stood"))
    players = players.checkpoint(eager=True).withColumn("person", F.monotonically_increasing_id())
    held = F.explode(F.sequence("month", "last", F.expr("interval 1 month")))
    every = players.select("person", F.inline("stood")).select(held.alias("month"), "row_id", "goals", "person")
    placed = with_positions(every, [F.col("goals").desc(), F.col("row_id").asc()], "position", ["month"])
    career = Window.partitionBy("person").orderBy("month")
    previous = F.when(F.lag("month").over(career) == F.add_months("month", -1), F.lag("position").over(career))
    placed = placed.select("month", "position", "person", previous.alias("previous_position"))
    then = F.filter("stood", lambda line: F.col("month").between(line["month"], line["last"]))[0]
    return placed.join(players, "person").withColumn("line", then).select(
        "month", "position", "line.row_id", "player", "line.club", "line.goals", "previous_position"
    )
