"""Exact top-k inner products with a pivot-distance index.

With one extra coordinate that gives all vectors the same length, the largest
inner product belongs to the smallest distance.  Every vector is keyed by its
nearest pivot and its distance to it, and each pivot's vectors are cut into rings.

A query first looks at some vectors of its own ring.  Its worst match there
bounds how far a better one can be, and the triangle inequality rules out all
rings beyond.  In the others it looks at the vectors from its own distance
outwards, and stops as soon as its matches rule out the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table, written

PIVOTS = 8  #: keys of the index, taken from the vectors themselves
RINGS = 64  #: most rings of a pivot, with about equally many vectors each
CELL_ROWS = 20_000  #: vectors that one task searches at once, and the fewest of a ring
QUERY_ROWS = 10_000  #: queries that meet them there
STEP_ROWS = 2_048  #: vectors by which a search widens at each step


def quantised(vector: Column) -> Column:
    """floor(64 * x) of every component; null where any component isn't finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * 64)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For every query row its ``k`` best other rows, ties to smaller ids.

    ``vectors`` holds ``vec_id`` and integer ``vector``.  Null vectors take no
    part; a shorter vector counts as padded with zeros; repeated rows count once.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    norm = F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)")
    limits = vectors.agg(F.max(norm), F.max(F.size("vector"))).first()
    if limits[0] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    reach, width = float(limits[0]), int(limits[1])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = lifted(matrix([row["vector"] for row in sample], width), reach)
    keyed = written(vectors.withColumn("query", is_query).mapInPandas(
        lambda frames: (keys(frame, pivots, reach, width) for frame in frames),
        "vec_id long, vector array<long>, query boolean, pivot int, distance double, centres array<double>",
    ))
    own_ring = ring(keyed)
    index = keyed.drop("query", "centres").withColumn("ring", own_ring)
    # One row per ring of a pivot, whatever the number of vectors.
    rings = [row.asDict() for row in index.groupBy("pivot", "ring").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.ceil(F.count("*") / CELL_ROWS).alias("parts")
    ).collect()]
    queries = keyed.where("query").select("vec_id", "vector", "centres", "pivot", own_ring.alias("ring"))
    near = matches(index, rings, queries.withColumns({
        "bound": F.lit(None).cast("long"), "part": F.lit(0)
    }), pivots, reach, width, k)
    worst = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("bound"))

    norm = F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)")
    radius = slack(F.sqrt(F.greatest(norm + reach - 2.0 * F.col("bound"), F.lit(0.0))))
    every = F.array(*[
        F.struct(*[F.lit(row[name]).alias(name) for name in ("pivot", "ring", "low", "high", "parts")]) for row in rings
    ])
    bounded = queries.drop("pivot", "ring").join(worst, "vec_id", "left").withColumn("radius", radius)
    open_rings = F.filter(every, lambda x: F.col("bound").isNull() | (
        (x["low"] <= F.get(F.col("centres"), x["pivot"]) + F.col("radius"))
        & (x["high"] >= F.get(F.col("centres"), x["pivot"]) - F.col("radius"))
    ))
    asked = bounded.withColumn("open", F.explode(open_rings)).select(
        "vec_id", "vector", "centres", "bound", "open.pivot", "open.ring",
        F.explode(F.sequence(F.lit(0), (F.col("open.parts") - 1).cast("int"))).alias("part"),
    )
    found = matches(index, rings, asked, pivots, reach, width, k)
    return found.select("query_id", "rank", "vec_id", "score")


def slack(radius: Column | float) -> Column | float:
    """A little more than a distance, for what rounding may have taken off."""
    return radius * (1 + 1e-9) + 1e-6


def ring(keyed: DataFrame) -> Column:
    """Number of a vector's ring around its pivot, from approximate quantiles."""
    shares = [i / RINGS for i in range(RINGS)]
    edges = {}
    for row in keyed.groupBy("pivot").agg(F.count("*").alias("rows"), F.percentile_approx("distance", shares).alias("edges")).collect():
        count = min(RINGS, -(-row["rows"] // CELL_ROWS))
        inner = [F.lit(row["edges"][RINGS * i // count]) for i in range(1, count)]
        edges[row["pivot"]] = F.array(*inner).cast("array<double>")
    found = F.create_map(*[F.lit(x) for pivot, row in edges.items() for x in (pivot, row)])
    return F.size(F.filter(found[F.col("pivot")], lambda edge: edge < F.col("distance")))


def matches(index: DataFrame, rings: list[dict], asked: DataFrame, pivots, reach: float, width: int, k: int) -> DataFrame:
    """The best ``k`` rows for each query among the parts of rings that it asks.

    Rows of a ring's part are copied once for every ``QUERY_ROWS`` queries that ask it.
    """
    cell = ["pivot", "ring", "part"]
    parts = F.create_map(*[F.lit(x) for row in rings for x in (f"{row['pivot']} {row['ring']}", row["parts"])])
    spread = F.xxhash64("vec_id")
    placed = index.withColumn("part", F.pmod(spread, parts[F.concat_ws(" ", "pivot", "ring")]).cast("int"))
    asked = written(asked)
    chunks = asked.groupBy(*cell).agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("chunks"))
    copies = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    rows = placed.join(chunks, cell).select(*cell, "vec_id", "vector", "distance", copies)
    # The same counts under names of their own, as Spark asks where one table is joined twice.
    queries = asked.join(chunks.toDF(*cell, "askers"), cell).withColumn("chunk", F.pmod(spread, "askers").cast("int"))
    found = rows.groupBy(*cell, "chunk").cogroup(queries.groupBy(*cell, "chunk")).applyInPandas(
        lambda some, askers: search(some, askers, reach, width, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to one width."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with the coordinate that makes all of them equally long."""
    vectors = vectors.astype(float)
    rest = np.sqrt(np.maximum(reach - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def keys(frame: pd.DataFrame, pivots: np.ndarray, reach: float, width: int) -> pd.DataFrame:
    """The nearest pivot of each vector, and how far each pivot is from it as a query."""
    vectors = matrix(frame["vector"], width)
    away = lambda points: np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(2))
    distance = away(lifted(vectors, reach))
    centres = away(np.column_stack([vectors.astype(float), np.zeros(len(vectors))]))
    return frame.assign(pivot=distance.argmin(1).astype(np.int32), distance=distance.min(1), centres=list(centres))


def search(rows: pd.DataFrame, queries: pd.DataFrame, reach: float, width: int, k: int) -> pd.DataFrame:
    """The best ``k`` rows of one part of a ring for each query.

    Rows that score less than a query's ``bound`` needn't be found.
    """
    out = []
    if len(rows) and len(queries):
        rows = rows.sort_values("distance")
        ids, distances = rows["vec_id"].to_numpy(), rows["distance"].to_numpy()
        exact = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        points = matrix(rows["vector"], width).astype(exact)
        asked = matrix(queries["vector"], width)
        norms = (asked.astype(float) ** 2).sum(1)
        own = np.stack(queries["centres"])[:, rows["pivot"].iloc[0]]
        bounds = queries["bound"].astype(float)
        for query_id, query, norm, centre, bound in zip(queries["vec_id"], asked.astype(exact), norms, own, bounds, strict=True):

            def reachable(score: float) -> tuple[int, int]:
                """Rows that the triangle inequality allows to score that much."""
                radius = slack(np.sqrt(max(norm + reach - 2.0 * score, 0)))
                return np.searchsorted(distances, centre - radius), np.searchsorted(distances, centre + radius, side="right")

            left, right = (0, len(ids)) if np.isnan(bound) else reachable(bound)
            low = high = min(max(int(np.searchsorted(distances, centre)), left), right)
            best_id, best = np.empty(0, np.int64), np.empty(0, np.int64)
            while low > left or high < right:
                new = np.r_[max(left, low - STEP_ROWS) : low, high : min(right, high + STEP_ROWS)]
                low, high = min(low, max(left, low - STEP_ROWS)), max(high, min(right, high + STEP_ROWS))
                new = new[ids[new] != query_id]
                best_id = np.concatenate([best_id, ids[new]])
                best = np.concatenate([best, (points[new] @ query).astype(np.int64)])
                order = np.lexsort((best_id, -best))[:k]
                best_id, best = best_id[order], best[order]
                if len(best) == k:
                    first, last = reachable(best[-1])
                    left, right = max(left, first), min(right, last)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_id, "score": best}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches of every row whose id is divisible by twenty."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)
