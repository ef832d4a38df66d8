"""Spans of documents that repeat earlier text: how they are named and merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark.llm import exchange
from scoutspark.llm.common import NO_ID
from scoutspark.llm.exchange import COVERED

MARK_SHIFT = 40  #: positions hold a mark of the document's text above these bits
SPAN_SCHEMA = "doc_id long, mark long, starts array<long>, ends array<long>"


def block_column(blocks: int):
    return F.pmod(F.coalesce("doc_id", F.lit(NO_ID)), F.lit(blocks)).cast("int")


def text_mark():
    return F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).bitwiseAND(0xFFFFF)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents that have spans, with their spans."""
    marked = documents.withColumn("mark", text_mark())
    spans = spans.withColumnsRenamed({"doc_id": "span_id", "mark": "span_mark"})
    same = marked["doc_id"].eqNullSafe(spans["span_id"]) & (marked["mark"] == spans["span_mark"])
    return marked.join(spans, same).drop("span_id", "span_mark")


def merge_spans(table: pa.Table, width: int) -> pa.Table:
    """Join the covered windows of each document into maximal spans."""
    doc, at, size = exchange.places(table)
    covered = exchange.unpack_all(table["state"], np.uint8) == COVERED
    doc, at, size = doc[covered], at[covered], size[covered]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    end = at + size[order] + width
    mark = at >> MARK_SHIFT
    new_doc = np.concatenate([[True], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])])[: len(doc)]
    # The mark stands above the offsets, so ends never reach the next document.
    group = np.cumsum(new_doc)
    reach = np.maximum.accumulate(end - (mark << MARK_SHIFT) + (group << MARK_SHIFT)) - (group << MARK_SHIFT)
    start = at - (mark << MARK_SHIFT)
    new = new_doc | np.concatenate([[True], start[1:] > reach[:-1]])[: len(doc)]
    begins = np.flatnonzero(new)
    stops = reach[np.append(begins[1:], len(doc)) - 1] if len(doc) else reach
    per_doc = np.flatnonzero(new_doc[begins])
    bounds = pa.array(np.append(per_doc, len(begins)).astype(np.int32))
    docs = doc[begins][per_doc]
    return pa.table({
        "doc_id": pa.array(docs, mask=docs == NO_ID),
        "mark": mark[begins][per_doc],
        "starts": pa.ListArray.from_arrays(bounds, pa.array(start[begins])),
        "ends": pa.ListArray.from_arrays(bounds, pa.array(stops)),
    })
