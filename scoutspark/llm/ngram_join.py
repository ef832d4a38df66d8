"""Group documents whose sets of word shingles nearly agree.

A document's shingles are hashed into groups, and the number in each group
makes it a point in space.  The overlap of two documents can't exceed the sum
of the smaller counts per group.  A tree over the points applies that bound
to whole branches at once; only pairs that pass it are compared exactly.

Counts alone can't keep a large corpus apart: far too many documents of one
length have similar counts.  So trees are joined only inside the buckets of
MinHash bands, and only documents whose points allow a link end up in one
neighbourhood.  Sharing a band is not enough, so a common template doesn't
chain documents together.  Bands miss a pair with four fifths of its shingles
in common once in 80 million times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import near_ids, read_table, text_batches, texts, written
from scoutspark.llm.windows import LOWER, fingerprints, mix, split_words
from scoutspark.operators.graph import component_labels

THRESHOLD = 85  #: shared shingles per hundred of the union that link two documents
WORDS = 4  #: words of a shingle
GROUPS = 64  #: counts of a document's point
BAND_ROWS = 6  #: hashes that a band joins; more make buckets smaller
BANDS = 60  #: (1 - 0.8 ** 6) ** 60 is about 1e-8
TILE_DOCS = 128  #: documents of each of the two parts that meet in one task
LEAF = 8  #: branches of a tree node
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(text: np.ndarray, lengths: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document, sorted, and how many each has."""
    found = split_words(LOWER[text], lengths)
    ends = np.cumsum(found.counts)
    starts = ends - found.counts
    owner = np.repeat(np.arange(len(lengths)), np.maximum(found.counts - words + 1, 0))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner) + starts[owner]
    values = fingerprints(found.codes, words)[place] if len(owner) else np.empty(0, np.uint64)
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    whole = [mix(fingerprints(found.codes[starts[i] : ends[i]], int(found.counts[i])) + found.counts[i].astype(np.uint64)) for i in short]
    values = np.concatenate([values, *whole])
    owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], (np.diff(owner) != 0) | (values[1:] != values[:-1])])[: len(values)]
    return values[new], np.bincount(owner[new], minlength=len(lengths))


def group_counts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One point per set: how many of its shingles fall into each group."""
    place = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + (values >> np.uint64(58)).astype(np.int64)
    return np.bincount(place, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def sketch(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, point and MinHash bands of each document's set."""
    for batch in text_batches(batches):
        values, counts = shingle_sets(batch.text, batch.lengths, words)
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        whole = np.zeros((len(counts), 2), np.uint64)
        bands = np.zeros((len(filled), BANDS), np.uint64)
        if len(filled):
            whole[filled, 0] = np.add.reduceat(values, starts)
            whole[filled, 1] = np.add.reduceat(mix(values), starts)
            for number, factor in enumerate(MULTIPLIERS):
                smallest = np.minimum.reduceat(values * factor, starts)
                band = number // BAND_ROWS
                bands[:, band] = mix(bands[:, band] + smallest + np.uint64(number))
        bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(batch.ids, mask=batch.ids == 2**63 - 1),
            "n_shingles": counts.astype(np.int64),
            "whole": pa.array([x.tobytes() for x in whole], pa.binary()),
            "point": pa.ListArray.from_arrays(
                np.arange(len(counts) + 1, dtype=np.int32) * GROUPS, group_counts(values, counts).reshape(-1)
            ),
            "bands": pa.ListArray.from_arrays(bounds, bands.reshape(-1).view(np.int64)),
        })


def similar_groups(documents: DataFrame, threshold: int = THRESHOLD, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked when they share at least ``threshold`` percent of
    all shingles that either has.  ``component_id`` is the smallest id that
    links lead to.  Texts without words, and null ids, are linked with nothing.
    """
    documents = texts(documents)
    schema = "doc_id long, n_shingles long, whole binary, point array<int>, bands array<long>"
    sketches = written(documents.mapInArrow(lambda x: sketch(x, words), schema))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("n_shingles", "whole").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "n_shingles", "whole").join(first, ["n_shingles", "whole"])
    copies = written(copies.select(F.col("doc_id").alias("src"), F.col("first").alias("dst")).distinct())
    chosen = copies.select(F.col("dst").alias("doc_id")).distinct()
    near = neighbourhoods(filled.join(chosen, "doc_id", "left_semi"), threshold)
    links = written(linked(documents, near, threshold, words))
    labels = component_labels(copies.unionByName(links))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(labels.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def neighbourhoods(sketches: DataFrame, threshold: int) -> DataFrame:
    """``doc_id, near, tiles``: documents that chains of possible links connect.

    Each document is first held against the smallest id of its buckets, which
    gathers large groups of near copies without comparing them in pairs.  Such
    a group then counts as one box around its points, and the boxes and single
    documents that still meet in a bucket are compared with each other.
    """
    bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = written(bands.join(shared.select("band", "low"), "band"))
    points = sketches.select("doc_id", "point", "n_shingles").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    points = written(points)
    firsts = points.withColumnsRenamed({"doc_id": "low", "point": "low_point", "n_shingles": "low_size"})
    overlap = F.aggregate(F.zip_with("point", "low_point", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    possible = (100 + threshold) * overlap >= threshold * (F.col("n_shingles") + F.col("low_size"))
    pairs = members.where("doc_id > low").select("doc_id", "low").distinct()
    edges = pairs.join(points, "doc_id").join(firsts, "low").where(possible)
    edges = written(edges.select(F.col("doc_id").alias("src"), F.col("low").alias("dst")))
    boxes = component_labels(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
    boxed = written(points.join(boxes, "doc_id", "left").withColumn("box", F.coalesce("found", "doc_id")).drop("found"))
    near = component_labels(edges.unionByName(box_links(members, boxed, threshold)))
    near = written(near.select(F.col("node").alias("doc_id"), F.col("component").alias("near")))
    return near.join(near.groupBy("near").agg(tile_count()), "near")


def tile_count() -> Column:
    return F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("tiles")


def box_links(members: DataFrame, boxed: DataFrame, threshold: int) -> DataFrame:
    """``src, dst``: boxes that share a bucket and may hold linked documents."""
    met = written(members.join(boxed.select("doc_id", "box"), "doc_id").select("band", "box").distinct())
    # Buckets with the same boxes are compared once.
    alike = [F.count("*").alias("boxes"), F.min("box").alias("first"), F.bit_xor(F.xxhash64("box")).alias("all")]
    buckets = met.groupBy("band").agg(*alike, tile_count()).where("boxes > 1")
    buckets = buckets.groupBy("boxes", "first", "all", "tiles").agg(F.min("band").alias("band"))
    corner = F.array(*(F.max(F.col("point")[i]) for i in range(GROUPS))).alias("corner")
    corners = boxed.groupBy("box").agg(corner, F.min("n_shingles").alias("least"))
    rows = met.join(buckets.select("band", "tiles"), "band").join(corners, "box")
    rows = in_tiles(rows, "box", "band", "corner", "least")
    return rows.groupBy("band", "tile").applyInArrow(lambda table: join_boxes(table, threshold), "src long, dst long").distinct()


def in_tiles(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Rows cut into ``tiles`` parts by ``key``, repeated so that every two parts meet in a ``tile``."""
    part = F.pmod(F.xxhash64(key), "tiles").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("part", other).alias("x"), F.greatest("part", other).alias("y")),
    )
    return rows.withColumn("part", part).select(key, *columns, F.explode(pairs).alias("tile"))


def join_boxes(table: pa.Table, threshold: int) -> pa.Table:
    boxes, least = table["box"].to_numpy(), table["least"].to_numpy()
    corners = table["corner"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    order = np.argsort(least, kind="stable")
    left, right = tree_join(corners[order], least[order], threshold)
    return pa.table({"src": boxes[order][left], "dst": boxes[order][right]})


def linked(documents: DataFrame, near: DataFrame, threshold: int, words: int) -> DataFrame:
    """Edges that connect all documents of a neighbourhood that links connect.

    A large neighbourhood is cut into parts, and every two parts meet in a
    task of their own, so that no task holds it whole.
    """
    members = near_ids(documents, near).join(near, "doc_id")
    sets = members.mapInArrow(lambda x: pack_sets(x, words), "doc_id long, near long, tiles int, shingles binary")
    tiles = in_tiles(sets, "doc_id", "near", "shingles")
    return tiles.groupBy("near", "tile").applyInArrow(lambda table: join_tile(table, threshold), "src long, dst long")


def pack_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = 0
        for part in text_batches([batch]):
            values, counts = shingle_sets(part.text, part.lengths, words)
            sets = np.split(values, np.cumsum(counts)[:-1])
            rows = batch.slice(place, len(counts)).select(["doc_id", "near", "tiles"])
            place += len(counts)
            yield rows.append_column("shingles", pa.array([x.tobytes() for x in sets], pa.binary()))


def join_tile(table: pa.Table, threshold: int) -> pa.Table:
    """A spanning forest of the links between the documents of one tile."""
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets])
    # Sorted by size, so that neighbours in the tree have similar corners.
    order = np.argsort(sizes, kind="stable")
    ids, sets, sizes = ids[order], [sets[i] for i in order], sizes[order]
    values = np.concatenate(sets)
    _, numbers = np.unique(values, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    left, right = tree_join(group_counts(values, sizes), sizes, threshold)
    root = np.arange(len(ids))
    held = np.zeros(numbers.max() + 1, np.int64)
    for i in np.unique(left):
        others = right[(left == i) & (root[right] != root[i])]
        if not len(others):
            continue
        mine = numbers[starts[i] : starts[i] + sizes[i]]
        held[mine] = 1
        theirs = np.concatenate([numbers[starts[j] : starts[j] + sizes[j]] for j in others])
        shared = np.add.reduceat(held[theirs], np.cumsum(sizes[others]) - sizes[others])
        held[mine] = 0
        links = others[100 * shared >= threshold * (sizes[i] + sizes[others] - shared)]
        if len(links):
            joined = np.unique(np.append(root[links], root[i]))
            root[np.isin(root, joined)] = joined[0]
    apart = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"src": pa.array(ids[apart], pa.int64()), "dst": pa.array(ids[root[apart]], pa.int64())})


def tree_join(points: np.ndarray, sizes: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose summed coordinate minima allow enough overlap.

    Levels of the tree hold the largest count per group and the smallest set
    size below each node.  Two nodes whose bound fails have no linked pair.
    """
    levels = [(points, sizes)]
    while len(levels[-1][0]) > 1:
        corner, least = levels[-1]
        begins = np.arange(0, len(corner), LEAF)
        levels.append((np.maximum.reduceat(corner, begins), np.minimum.reduceat(least, begins)))
    left = right = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        corner, least = levels[depth]
        if depth < len(levels) - 1:
            step = np.arange(LEAF)
            left, right = (left[:, None, None] * LEAF + step[:, None]), (right[:, None, None] * LEAF + step)
            left, right = (x.reshape(-1) for x in np.broadcast_arrays(left, right))
            keep = (left <= right) & (left < len(corner)) & (right < len(corner))
            left, right = left[keep], right[keep]
        most = np.minimum(corner[left], corner[right]).sum(1)
        # 100 * shared >= threshold * (a + b - shared), solved for shared.
        keep = (100 + threshold) * most >= threshold * (least[left] + least[right])
        left, right = left[keep], right[keep]
    apart = left != right
    return left[apart], right[apart]


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
