"""Clustering against brute force, on vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from scoutspark.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def expected_clusters(rows, count, rounds, seed, scale):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([np.floor(np.float32(v).astype(float) * scale) for _, v in rows]).astype(int)
    digest = lambda place: hashlib.sha256(f"{seed}:{ids[place]}".encode()).hexdigest()
    first = sorted(range(len(ids)), key=lambda place: (digest(place), vectors[place].tolist()))[:count]
    centroids = vectors[first]
    distances = lambda: ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        cluster = distances().argmin(1)
        for number in set(cluster):
            own = vectors[cluster == number]
            centroids[number] = own.sum(0) // len(own)
    cluster, distance = distances().argmin(1), distances().min(1)
    return sorted(
        (
            vec_id, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
            hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest(),
        )
        for vec_id, c, d in zip(ids, cluster, distance, strict=True)
    )


@pytest.mark.parametrize("count, spread", [(7, 1.0), (7, 0.02), (500, 1.0)])
def test_clusters_equal_brute_force(spark, count, spread):
    draw = random.Random(3)
    centres = [[draw.uniform(-3, 3) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, spread) for x in draw.choice(centres)]) for i in range(250)]
    rows += [(1000 + i, [0.5] * 5) for i in range(100)] + rows[:5]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 1.0, 1.0, 1.0]), (2004, [float("nan")] * 5),
           (2005, [float("inf")] * 5)]
    table = spark.createDataFrame([(i, v, "c", "v") for i, v in rows + odd], SCHEMA)
    found = centroid_clusters.clusters(table, count=count, rounds=3, seed=9, components=5, scale=16)
    assert sorted(map(tuple, found.collect())) == expected_clusters(rows, count, 3, 9, 16)


def test_equally_near_centroids_go_to_the_first():
    centroids = np.array([[4, 0], [0, 0], [0, 0], [2, 2]])
    cluster, distance = centroid_clusters.nearest_centroids(np.array([[2, 0], [0, 0], [9, 9]]), centroids)
    assert cluster.tolist() == [0, 1, 3]
    assert distance.tolist() == [4, 0, 98]


def test_no_vectors_and_far_components(spark):
    arguments = {"count": 3, "rounds": 1, "seed": 1, "components": 2, "scale": 1}
    assert centroid_clusters.clusters(spark.createDataFrame([], SCHEMA), **arguments).collect() == []
    far = spark.createDataFrame([(1, [1e30, 0.0], "c", "v")], SCHEMA)
    with pytest.raises(ValueError, match="below"):
        centroid_clusters.clusters(far, **arguments)
