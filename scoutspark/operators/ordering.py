"""Ordered results: full rankings, top-k per group and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutspark.session import checkpoint_root


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    group: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of each row in ``order`` (within ``group``).

    A window without a partition clause would pull every row into one task.
    Instead the rows are range-partitioned on ``group + order`` and sorted
    inside each partition; the sorted data is checkpointed to the shared
    checkpoint folder, which fixes partition contents (range bounds come
    from sampling) and cuts lineage.  Per-partition counts, at most one row
    per (partition, group), then give each partition's offset, and a row's
    place is its offset plus its index inside the partition.  ``order`` must
    be a total order (end it with a unique column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols = [F.col(g) for g in group]
    sort_keys = [*(g.asc_nulls_first() for g in group_cols), *order]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps them in order.
    ranged = df.repartitionByRange(partitions, *sort_keys) if partitions else df.repartitionByRange(*sort_keys)
    ranged = ranged.sortWithinPartitions(*sort_keys)
    ranged = ranged.checkpoint(eager=True)

    tagged = ranged.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    keys = ["_pid", *group]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # Rows of a group in earlier partitions; the counts table holds at most
    # (partitions + groups) rows.
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_first", "_offset"
    )
    # Partitions and groups are few beside the rows; adaptive execution
    # broadcasts the grouped offsets where their measured size allows.
    if not group:
        offsets = F.broadcast(offsets)
    condition = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    joined = tagged.join(offsets, on=condition, how="inner")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.select(position.cast("long").alias(name), *df.columns)


def ranked_report(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The report ``columns`` of ``df``, among them the gap-free ``position``.

    Other columns are dropped first, so the sort carries none of them; hence
    ``order`` may only name report columns.
    """
    return with_positions(df.select(*[c for c in columns if c != "position"]), order).select(*columns)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank.

    Spark plans the ranked filter as a ``WindowGroupLimit`` before and after
    the shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= F.lit(n)).withColumn(
        rank_name, F.col(rank_name).cast("int")
    )


def paginate(df: DataFrame, order: Sequence[Column], pages: int = 1, size: int = 50) -> DataFrame:
    """The first ``pages * size`` rows in ``order`` with their place, plus how
    many rows remain after the page (the same on every row).

    The page is a distributed top-k; the remainder is a scalar count.
    """
    take = pages * size
    page = df.orderBy(*order).limit(take)
    ranked = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    total = df.select(F.count(F.lit(1))).scalar()
    return ranked.withColumn("remaining", F.greatest(total - F.lit(take), F.lit(0)).cast("long"))
