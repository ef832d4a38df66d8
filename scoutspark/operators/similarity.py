"""Nearest playing profiles within a position, without comparing all pairs.

Each selected player is a point: goals per 90 minutes, share of games
started and share of the club's minutes.  Players with identical points
form one *site*; a site keeps only its ``k + 1`` smallest row ids (enough to
answer any of its members), so a profile shared by a third of the table
costs no more than any other.

The sites of a position are cut into blocks of equal size: by the first
coordinate into slabs, each slab by the second one into strips and each strip
by the third.  Crowded regions so get small blocks and sparse ones large
blocks.  The ``k``-th distance inside its own block limits how far a site has
to look; it is then compared only with the blocks that come that near, which
makes the answer exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scoutspark.operators.ordering import top_n_per_group, with_positions
from scoutspark.session import checkpoint_root

AXES = ["px", "py", "pz"]
SITE = ["field_position", *AXES]
# Sites in a block, and how many sites are compared with one at a time.
BLOCK_SITES = 512
CHUNK = 1024


def profile_points(selection: DataFrame) -> DataFrame:
    """Rows with minutes and a position, with their profile point."""
    rows = selection.where((F.col("mins") > 0) & F.col("field_position").isNotNull())
    return rows.select(
        "row_id",
        "field_position",
        (F.col("goals") * F.lit(90.0) / F.col("mins")).alias("px"),
        (F.col("starts") / F.col("games")).alias("py"),
        (F.col("team_time_pct") / F.lit(100.0)).alias("pz"),
    )


def _blocks(sites: DataFrame, size: int) -> DataFrame:
    """Add ``block``: its number within the position, for at most ``size``
    neighbouring sites each."""
    cuts = sites.groupBy("field_position").agg(F.ceil(F.cbrt(F.count("*") / size)).alias("_cuts"))
    placed = sites.join(F.broadcast(cuts), "field_position").withColumn("block", F.lit(0).cast("long"))
    for level, order in enumerate((["px", "py", "pz"], ["py", "pz", "px"], ["pz", "px", "py"])):
        placed = with_positions(placed, [F.col(c).asc() for c in order], "_place", ["field_position", "block"])
        part = F.floor((F.col("_place") - 1) / (size * F.pow("_cuts", F.lit(2 - level))))
        placed = placed.withColumn("block", F.col("block") * F.col("_cuts") + part).drop("_place")
    return placed.drop("_cuts")


def _gap(low: Sequence[str], high: Sequence[str]) -> Column:
    """Distance from the box between corners ``low`` and ``high`` to the box of
    the other block."""
    sides = [
        F.greatest(F.col(f"other_low.{c}") - F.col(h), F.col(l) - F.col(f"other_high.{c}"), F.lit(0.0))
        for c, l, h in zip(AXES, low, high)
    ]
    return F.sqrt(sum((side * side for side in sides), F.lit(0.0)))


def _distances(some: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    return np.sqrt(sum(np.subtract.outer(some[c].to_numpy(), others[c].to_numpy()) ** 2 for c in AXES))


def _with_reach(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Add each site's ``k``-th distance within its block (infinite without one)."""
    if len(block) <= k:
        return block.assign(reach=np.inf)
    distances = _distances(block, block)
    np.fill_diagonal(distances, np.inf)
    # A little more, so that rounding never hides a block.
    return block.assign(reach=np.partition(distances, k - 1, axis=1)[:, k - 1] * (1 + 1e-9))


def _nearest_in_block(asking: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each asking site the ``k`` nearest others of the block within its
    reach, ties by smaller site."""
    block = block.sort_values("site")
    sites = block["site"].to_numpy()
    found = [pd.DataFrame({"site": sites[:0], "neighbor": sites[:0], "distance": np.zeros(0)})]
    for start in range(0, len(asking), CHUNK):
        some = asking.iloc[start : start + CHUNK]
        own = some["site"].to_numpy()
        distances = _distances(some, block)
        near = (distances <= some["reach"].to_numpy()[:, None]) & (own[:, None] != sites)
        row, column = np.nonzero(near)
        distance = distances[row, column]
        order = np.lexsort((column, distance, row))
        row, column, distance = row[order], column[order], distance[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(
            pd.DataFrame({"site": own[row[first]], "neighbor": sites[column[first]], "distance": distance[first]})
        )
    return pd.concat(found)


def _nearest_sites(sites: DataFrame, k: int, size: int) -> DataFrame:
    """For each site the ``k`` nearest others of its position, ties by smaller
    site.  ``site`` is the smallest row id of the site."""
    key = ["field_position", "block"]
    blocked = _blocks(sites.select("site", *SITE), size)
    reaching = blocked.groupBy(*key).applyInPandas(
        lambda block: _with_reach(block, k), StructType([*blocked.schema, StructField("reach", DoubleType())])
    ).checkpoint(eager=True)
    corner = lambda bound, name: F.struct(*[bound(c).alias(c) for c in AXES]).alias(name)
    boxes = reaching.groupBy(*key).agg(corner(F.min, "low"), corner(F.max, "high"), F.max("reach").alias("farthest"))
    boxes = boxes.checkpoint(eager=True)
    # Blocks are few beside the sites; one box each is compared.
    others = boxes.select(
        "field_position", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high")
    )
    pairs = boxes.repartition(*key).join(F.broadcast(others), "field_position").where(
        _gap([f"low.{c}" for c in AXES], [f"high.{c}" for c in AXES]) <= F.col("farthest")
    ).select(*key, "other", "other_low", "other_high")
    asking = reaching.join(pairs, key).where(_gap(AXES, AXES) <= F.col("reach")).select(
        "field_position", F.col("other").alias("block"), "site", *AXES, "reach"
    )
    asked = reaching.select(*[F.col(c).alias(c) for c in (*key, "site", *AXES)])
    answers = asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        lambda some, block: _nearest_in_block(some, block, k), "site bigint, neighbor bigint, distance double"
    )
    return top_n_per_group(answers, ["site"], [F.col("distance").asc(), F.col("neighbor").asc()], k)


def nearest_profiles(selection: DataFrame, k: int = 5, block_sites: int = BLOCK_SITES) -> DataFrame:
    """For each row, the ``k`` other rows of the same position nearest by
    Euclidean distance (ties by smaller row id); fewer when the position
    has fewer other rows."""
    checkpoint_root(selection.sparkSession)
    points = profile_points(selection).checkpoint(eager=True)
    # The k + 1 first members of every site answer for all of its members.
    leaders = top_n_per_group(points, SITE, [F.col("row_id").asc()], k + 1, "member")
    sites = leaders.groupBy(*SITE).agg(F.sort_array(F.collect_list("row_id")).alias("members"))
    sites = sites.withColumn("site", F.col("members")[0]).checkpoint(eager=True)

    at = lambda distance: lambda row_id: F.struct(distance.alias("distance"), row_id.alias("row_id"))
    offered = sites.select(F.col("site").alias("neighbor"), "members")
    near = _nearest_sites(sites, k, block_sites).join(offered, "neighbor").groupBy("site").agg(
        F.sort_array(F.flatten(F.collect_list(F.transform("members", at(F.col("distance")))))).alias("near")
    )
    own = F.transform("members", at(F.lit(0.0)))
    ranked = sites.join(near, "site", "left").select(
        *SITE, F.slice(F.concat(own, F.coalesce("near", F.array().cast(near.schema["near"].dataType))), 1, k + 1).alias("ranked")
    )
    others = F.slice(F.filter("ranked", lambda other: other["row_id"] != F.col("row_id")), 1, k)
    return points.join(ranked, SITE).select("row_id", F.posexplode(others).alias("place", "other")).select(
        "row_id", (F.col("place") + 1).alias("neighbor_rank"), F.col("other.row_id").alias("neighbor_row_id"), "other.distance"
    )
