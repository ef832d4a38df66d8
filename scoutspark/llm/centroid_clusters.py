"""Cluster vectors around centroids, searching each one by a threshold algorithm.

Every dimension keeps its centroid values in sorted order.  A vector enters
each of these lists at its own value and walks outwards, always to the nearer
side, and measures the centroids it meets.  A centroid that it hasn't met yet
differs in every dimension by at least the next gap of that list, so the walk
stops once the squared gaps add up to more than the best distance found.

Vectors are whole numbers, so distances, ties and centroids are exact and
don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table, written

LARGEST = 2**27  #: components stay below this size, so that squared distances fit 64 bits
STEP_ROWS = 1_024  #: vectors that walk side by side

ASSIGNED = "vec_id long, cluster int, distance long"
SUMS = "cluster int, rows long, sums array<long>"


def whole_numbers(vector: Column, components: int, scale: int) -> Column:
    """floor(scale * x) of each component; null unless all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when((F.size(vector) == components) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    count, width = centroids.shape
    order = centroids.argsort(axis=0, kind="stable")
    beyond = np.full((1, width), 4 * LARGEST)
    lists = np.vstack([-beyond, np.take_along_axis(centroids, order, 0), beyond])
    right = np.column_stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in range(width)])
    left, dimension = right - 1, np.arange(width)
    measured = np.full((len(vectors), count), np.iinfo(np.int64).max)
    walking = np.arange(len(vectors))
    while len(walking):
        here = vectors[walking]
        below, above = here - lists[left, dimension], lists[right, dimension] - here
        # An exhausted list has shown every centroid; its gap only has to be large.
        gap = np.minimum(np.minimum(below, above), 2 * LARGEST)
        going = (gap**2).sum(1) <= measured[walking].min(1)
        going &= (measured[walking] == np.iinfo(np.int64).max).any(1)
        walking, left, right = walking[going], left[going], right[going]
        down = (below <= above)[going]
        met = np.zeros((len(walking), count), bool)
        met[np.arange(len(walking))[:, None], order[np.where(down, left, right) - 1, dimension]] = True
        row, centroid = np.nonzero(met & (measured[walking] == np.iinfo(np.int64).max))
        measured[walking[row], centroid] = ((vectors[walking[row]] - centroids[centroid]) ** 2).sum(1)
        left, right = left - down, right + ~down
    return measured.argmin(1), measured.min(1)


def checked(vectors: np.ndarray) -> np.ndarray:
    if vectors.max(initial=0) >= LARGEST or vectors.min(initial=0) <= -LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} once scaled")
    return vectors


def steps(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), STEP_ROWS):
            part = batch.slice(start, STEP_ROWS)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield part, checked(vectors)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, nearest centroid and squared distance of every vector."""

    def assign(batches):
        for part, rows in steps(batches, centroids.shape[1]):
            cluster, distance = nearest_centroids(rows, centroids)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    return vectors.mapInArrow(assign, ASSIGNED)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays.

    Every batch sends one sum per cluster, so the shuffle doesn't grow with a
    cluster that holds most vectors.
    """
    count, width = centroids.shape

    def add_up(batches):
        for _, rows in steps(batches, width):
            cluster = nearest_centroids(rows, centroids)[0]
            present, place = np.unique(cluster, return_inverse=True)
            sums = np.zeros((len(present), width), np.int64)
            np.add.at(sums, place, rows)
            yield pa.RecordBatch.from_pylist([
                {"cluster": int(c), "rows": int(n), "sums": total}
                for c, n, total in zip(present, np.bincount(place), sums.tolist(), strict=True)
            ], schema=pa.schema([("cluster", pa.int32()), ("rows", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    total = lambda value: F.sum(value.cast("decimal(38,0)"))
    sums = vectors.mapInArrow(add_up, SUMS).groupBy("cluster").agg(
        total(F.col("rows")).alias("rows"), F.array(*[total(F.col("sums")[d]) for d in range(width)]).alias("sums")
    )
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid
        moved[row["cluster"]] = [int(value) // int(row["rows"]) for value in row["sums"]]
    return moved


def clusters(vectors: DataFrame, count: int, rounds: int, seed: int, components: int, scale: int) -> DataFrame:
    """Cluster the ``embedding`` vectors of a table in ``rounds`` rounds.

    Starts from the ``count`` vectors whose hashed ids and ``seed`` come first,
    or from all vectors if there are fewer.  Returns ``vec_id``, ``cluster``,
    squared ``distance``, its sums over the cluster (``cluster_inertia``) and
    over all vectors (``inertia``), and a digest of the cluster's final
    centroid.  Vectors of another length, null ones and those that hold null or
    non-finite components take no part; repeated rows each count; an empty
    table gives no rows.  A scaled component of 2**27 or more is an error.
    """
    kept = vectors.select("vec_id", whole_numbers(F.col("embedding"), components, scale).alias("vector"))
    kept = written(kept.where("vector is not null"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "vector").limit(count).collect()
    if not first:
        return kept.sparkSession.createDataFrame(
            [], f"{ASSIGNED}, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = checked(np.array([row["vector"] for row in first]))
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    found = written(assigned(kept, centroids))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per centroid
    inertia = sum(row["cluster_inertia"] for row in sums)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = kept.sparkSession.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], inertia, digests[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-component embeddings in forty clusters, after five rounds."""
    vectors = read_table(spark, folder, "embeddings")
    return clusters(vectors, count=40, rounds=5, seed=2, components=64, scale=256)
