"""The latest event before a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutspark.operators.cleaning import coerce_stats


def latest_before(
    rows: DataFrame, events: DataFrame, key: str, time: str, tie: str, values: Sequence[str], slice_by: str = "day"
) -> DataFrame:
    """Every row with the ``values`` of its key's latest event before its time.

    ``rows`` and ``events`` both have ``key`` and ``time``.  Of events at one
    time the largest ``tie`` counts; an event at the row's own time doesn't.
    Values are null where there is no such event or the key is null.  They must
    not be named like columns of ``rows``.

    Each key's time is cut into slices.  A row looks for its event within its
    slice, and otherwise takes the last event of the slices before it, of which
    only one row each is kept.  No event meets more than its neighbours in time,
    and a key with very many rows is spread over its slices.
    """
    part = F.date_trunc(slice_by, time)
    event = F.struct(F.col(time).alias("at"), F.col(tie).alias("tie"), *values)
    happened = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, part.alias("_slice"), F.col(time).alias("_at"), event.alias("_event")
    )
    asking = rows.select(key, part.alias("_slice"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    asked = asking.where(F.col(key).isNotNull() & F.col("_at").isNotNull())

    # At one time rows come first, so that they don't see its events.
    order = Window.partitionBy(key, "_slice").orderBy("_at", F.col("_row").isNull(), "_event.tie")
    both = asked.withColumn("_event", F.lit(None).cast(happened.schema["_event"].dataType)).unionByName(
        happened.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType))
    )
    within = both.withColumn("_event", F.last("_event", ignorenulls=True).over(order)).where("_row is not null")

    last = happened.groupBy(key, "_slice").agg(F.max_by("_event", F.struct("_event.at", "_event.tie")).alias("_last"))
    slices = asked.select(key, "_slice", F.lit(None).cast(last.schema["_last"].dataType).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last.unionByName(slices.distinct()).groupBy(key, "_slice").agg(F.first("_last", ignorenulls=True).alias("_last"))
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
        .select(key, "_slice", "_carried")
    )
    found = within.join(carried, [key, "_slice"]).select("_row", F.coalesce("_event", "_carried").alias("_event"))
    without = asking.where(F.col(key).isNull() | F.col("_at").isNull()).select("_row")
    return found.unionByName(without, allowMissingColumns=True).select("_row.*", *[F.col("_event")[v].alias(v) for v in values])


def squad_last_stats(market: DataFrame, players: DataFrame) -> DataFrame:
    """Each squad row with the latest stat line of the same name scraped before it."""
    from_line = {"row_id": "stat_row_id", "club": "stat_club"}
    lines = players.select("player", "scraped_at", *from_line, "games", "mins", "goals").withColumnsRenamed(from_line)
    lines = coerce_stats(lines).withColumn("seen_at", F.col("scraped_at"))
    values = ["stat_row_id", "stat_club", "seen_at", "games", "mins", "goals"]
    squad = market.select("row_id", "player", "club", "scraped_at")
    return latest_before(squad, lines, "player", "scraped_at", "stat_row_id", values).drop("scraped_at")
