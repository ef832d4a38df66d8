"""Helpers shared by the corpus operators: inputs, sizes, batches of text."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutspark.session import work_path

#: Bytes of text that one numpy pass works on.
BATCH_BYTES = 2_000_000
#: Bytes of text that meet in one group of documents.
BLOCK_BYTES = 6_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """The id and whole text of every document (null text: empty)."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def block_count(documents: DataFrame) -> int:
    """Number of document groups that keeps each near ``BLOCK_BYTES``."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(documents.sparkSession), -(-size // BLOCK_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared scratch folder and read back.

    Cuts the lineage as a checkpoint does, but as compressed Parquet.  The folder
    is deleted when the application ends.
    """
    spark = frame.sparkSession
    path = work_path(spark, "stages", uuid.uuid4().hex)
    frame.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(frame.schema).parquet(path)


class TextBatch(NamedTuple):
    """Documents laid end to end as UTF-8 bytes."""

    ids: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    def marks(self) -> np.ndarray:
        """A number per document, from its text, that tells rows with one id apart."""
        ends = np.cumsum(self.lengths)
        pieces = zip(ends - self.lengths, ends, strict=True)
        return np.array([zlib.crc32(self.text[a:b]) & 0xFFFFF for a, b in pieces], np.int64)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBatch]:
    """Cut Arrow batches of (doc_id, text) into runs of about ``BATCH_BYTES``."""
    for batch in batches:
        column = batch.column("text").cast(pa.large_string())
        if not len(column):
            continue
        buffers = column.buffers()
        bounds = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
        text = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
        ids = document_order(batch.column("doc_id"))
        start = 0
        while start < len(ids):
            stop = int(np.searchsorted(bounds, bounds[start] + BATCH_BYTES, side="right"))
            stop = min(max(stop, start + 1), len(ids))
            yield TextBatch(ids[start:stop], np.diff(bounds[start : stop + 1]), text[bounds[start] : bounds[stop]])
            start = stop


#: Stands for a null document id, which sorts after all others.
NO_ID = 2**63 - 1


def document_order(ids: pa.Array) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


#: Bits of the fixed-size sketch that ``near_ids`` broadcasts (one megabyte).
SKETCH_BITS = 1 << 23


def near_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents that may occur in ``ids``, found before any text is shuffled.

    The ids set bits of one fixed-size bitmap, whatever their number; a join
    that follows removes the documents that share a bit by chance.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SKETCH_BITS))
    bits = (
        ids.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.expr("substring(bits, int(place div 8) + 1, 1)")), 16, 10).cast("int")
    return (
        documents.withColumn("bucket", F.bitmap_bucket_number(slot))
        .withColumn("place", place)
        .join(F.broadcast(bits), "bucket")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, int(place % 8))")) != 0)
        .drop("bucket", "place", "bits")
    )


#: Labelled rows of each label that a classifier learns from.
SAMPLE_ROWS = 1_000
#: Parts of a label's rows that are narrowed down side by side.
SAMPLE_PARTS = 64


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple]:
    """At most ``rows`` pairs of whole text and ``label`` per label, in a fixed random order.

    The bound covers training alone.  ``labels`` holds ``doc_id`` and
    ``label``, with few distinct labels.  Rows are chosen by id, so that no
    text is shuffled.
    """
    place = F.xxhash64("doc_id")
    chosen = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
    for keys in (["label", F.pmod(place, F.lit(SAMPLE_PARTS))], ["label"]):
        order = Window.partitionBy(*keys).orderBy(place, "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).drop("place")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").collect()
    return sorted({(row["text"], row["label"]) for row in found})


def held_out() -> Column:
    """One document in five, chosen by its id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
