"""Remove byte strings that already occurred earlier in the corpus.

The text of all documents counts as one long string in document order.  A
byte goes if a ``width``-byte string over it starts at an earlier position
too: its longest previous factor, read off the nearest smaller positions in
suffix order, is at least ``width`` long.  The first copy of everything stays.

Only the first ``width`` bytes of a suffix matter, so suffixes are ordered by
fingerprints of those bytes, which are dealt out over the cluster.  A first
pass compares whole runs of windows that share an anchor and settles nearly
all copies; only runs that agree in part are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm import exchange
from scoutspark.llm.common import NO_ID, block_count, near_ids, read_table, text_batches, texts, written
from scoutspark.llm.exchange import COVERED, OPEN, Pieces
from scoutspark.llm.spans import MARK_SHIFT, SPAN_SCHEMA, block_column, merge_spans, text_mark, with_spans
from scoutspark.llm.windows import BYTE_CODES, anchored_runs, fingerprints

WIDTH = 100  #: shortest repeated string, in bytes
ANCHOR = 48  #: bytes of a window that decide with which others it is compared


def repeated_spans(documents: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Byte spans to remove: ``doc_id, mark, starts, ends``, for documents with any.

    Rows with one ``doc_id`` and one text are one document; rows with one id
    and different texts are told apart by ``mark``, in whose order they count.
    """
    documents = texts(documents)
    blocks = block_count(documents) | 1
    runs = documents.mapInArrow(lambda x: deal_runs(x, blocks, width, anchor), exchange.PACKED_SCHEMA)
    states = written(exchange.earlier_pieces(runs, blocks, across=False))
    open_ids = states.mapInArrow(lambda x: open_documents(x), "doc_id long")
    texts_to_compare = near_ids(documents, open_ids).withColumn("block", block_column(blocks))
    windows = (
        texts_to_compare.groupBy("block")
        .cogroup(states.groupBy("block"))
        .applyInArrow(lambda docs, found: deal_windows(docs, found, blocks, width), exchange.PACKED_SCHEMA)
    )
    found = exchange.earlier_pieces(windows, blocks, across=False)
    return found.groupBy("block").applyInArrow(lambda table: merge_spans(table, width), SPAN_SCHEMA)


def deal_runs(batches: Iterable[pa.RecordBatch], slots: int, width: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        _, runs = anchored_runs(BYTE_CODES[batch.text], batch.lengths, width, anchor)
        ends = np.cumsum(batch.lengths)
        owner = np.searchsorted(ends, runs.first, side="right")
        at = runs.first - (ends - batch.lengths)[owner] + (batch.marks() << MARK_SHIFT)[owner]
        pieces = Pieces(runs.anchor, runs.content, batch.ids[owner], at, (runs.last - runs.first).astype(np.int32))
        yield from exchange.as_batches(exchange.deal(pieces, slots, across=False))


def open_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of documents that hold runs to compare window by window."""
    for batch in batches:
        for doc, state in zip(batch["doc"], batch["state"], strict=True):
            ids = exchange.unpack(doc.as_py(), np.int64)
            ids = np.unique(ids[exchange.unpack(state.as_py(), np.uint8) == OPEN])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, mask=ids == NO_ID)})


def deal_windows(documents: pa.Table, states: pa.Table, slots: int, width: int) -> pa.Table:
    """Settled runs as they are, and every window of the open runs."""
    doc, at, size = exchange.places(states)
    state = exchange.unpack_all(states["state"], np.uint8)
    settled = state == COVERED
    rows = []
    if settled.any():
        places = exchange.packed_places(Pieces(doc, doc, doc, at, size).take(settled))
        slot = int(doc[settled][0] % slots)
        rows.append({"slot": slot, "key": None, "content": None, **places, "state": exchange.pack(state[settled])})
    wanted = np.rec.fromarrays([doc[~settled], at[~settled] >> MARK_SHIFT], names="doc,mark")
    order = np.argsort(wanted, kind="stable")
    wanted, first, last = wanted[order], at[~settled][order], size[~settled][order]
    for batch in text_batches(documents.to_batches()):
        keys = np.rec.fromarrays([batch.ids, batch.marks()], names="doc,mark")
        low, high = np.searchsorted(wanted, keys), np.searchsorted(wanted, keys, side="right")
        hits = high - low
        if not hits.any():
            continue
        row = np.repeat(np.arange(len(keys)), hits)
        run = np.arange(len(row)) - np.repeat(np.cumsum(hits) - hits, hits) + low[row]
        count = last[run].astype(np.int64) + 1
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(first[run], count) + step
        begin = np.repeat((np.cumsum(batch.lengths) - batch.lengths)[row], count)
        names = fingerprints(BYTE_CODES[batch.text], width)[begin + (place & ((1 << MARK_SHIFT) - 1))]
        none = np.zeros(len(names), np.int32)
        pieces = Pieces(names, names, np.repeat(batch.ids[row], count), place, none)
        rows.extend(exchange.deal(pieces, slots, across=False))
    return pa.Table.from_pylist(rows, schema=exchange.PACKED_TYPE)


#: Bytes between the end of each span and the start of the next one.
KEPT = """
unhex(array_join(zip_with(
  array_insert(ends, 1, 0L), array_append(starts, bigint(octet_length(text))),
  (a, b) -> hex(substring(cast(text AS binary), int(a) + 1, int(b - a)))), ''))
"""


#: The same as text.  A character that lost some of its bytes goes altogether.
KEPT_TEXT = """
array_join(zip_with(
  array_insert(ends, 1, 0L), array_append(starts, bigint(octet_length(text))),
  (a, b) -> replace(make_valid_utf8(cast(substring(cast(text AS binary), int(a) + 1, int(b - a)) AS string)),
                    '\ufffd', '')), '')
"""


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    Documents that consist of repeats alone are left out.
    """
    spans = written(repeated_spans(documents))
    spans = spans.withColumnsRenamed({name: f"repeat_{name}" for name in spans.columns})
    marked = documents.withColumn("repeat_text_mark", text_mark())
    same = marked["doc_id"].eqNullSafe(spans["repeat_doc_id"]) & (marked["repeat_text_mark"] == spans["repeat_mark"])
    kept = F.expr(KEPT_TEXT.replace("ends", "repeat_ends").replace("starts", "repeat_starts"))
    cut = marked.join(spans, same, "left").withColumn(
        "text", F.when(F.col("repeat_starts").isNull(), F.col("text")).otherwise(kept)
    )
    return cut.where("repeat_starts is null or btrim(text) != ''").select(*documents.columns)


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, and a digest of the rest."""
    documents = read_table(spark, folder, "documents")
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = written(repeated_spans(documents))
    length = F.expr("aggregate(zip_with(starts, ends, (a, b) -> b - a), 0L, (x, y) -> x + y)")
    cut = with_spans(near_ids(documents, spans), spans).withColumn("kept", F.expr(KEPT)).select(
        F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark"), length.alias("removed"),
        F.size("starts").alias("spans"), F.sha2("kept", 256).alias("rest"),
    ).distinct()
    whole = documents.select(
        "doc_id", text_mark().alias("mark"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
    )
    same = whole["doc_id"].eqNullSafe(cut["cut_id"]) & (whole["mark"] == cut["cut_mark"])
    return whole.join(cut, same, "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "digest").alias("kept_sha256"),
    )
