"""Find which pieces of text occurred before, without sending text around.

Pieces travel as fingerprints, packed into one binary column per field and
dealt out by fingerprint.  Each batch first settles what it can by itself, so
a piece that a third of all documents share is sent once per batch and not
once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoutspark.llm.windows import mix

COVERED, OPEN = 1, 2  #: an earlier equal piece exists / parts may have one
PACKED_SCHEMA = "slot int, key binary, content binary, doc binary, at binary, size binary, state binary"
STATE_SCHEMA = "block int, doc binary, at binary, size binary, state binary"


class Pieces(NamedTuple):
    """Pieces of documents: runs of ``size + 1`` windows that start at ``at``."""

    key: np.ndarray  #: fingerprint that parts shared with other pieces imply
    content: np.ndarray  #: fingerprint of the whole piece
    doc: np.ndarray  #: document id
    at: np.ndarray  #: position in the document, after the document's mark
    size: np.ndarray

    def take(self, chosen: np.ndarray) -> Pieces:
        return Pieces(*(field[chosen] for field in self))


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, equal-weight bytes together so that they compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def unpack_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [unpack(x.as_py(), kind) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def settle(pieces: Pieces, across: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Put pieces in suffix order and look at the nearest smaller positions.

    Fingerprints stand for the text that starts at a position, so sorting by
    them brings equal beginnings together.  Inside such a stretch positions
    ascend, and the previous smaller position is the stretch's first one.
    ``across`` counts only earlier documents, not earlier places of the same.

    Returns the order and, in that order: whether an earlier equal piece
    exists, whether the key has several contents (or documents, for
    ``across``), and the content's rank among those that share its key.
    """
    order = np.lexsort((pieces.at, pieces.doc, pieces.content, pieces.key))
    if not len(order):
        return order, *(np.empty(0, bool),) * 2, order
    key, content, doc, at, _ = pieces.take(order)
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new = new_key | np.concatenate([[True], content[1:] != content[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    earlier = doc[head] < doc
    if not across:
        earlier |= (doc[head] == doc) & (at[head] < at)
    starts = np.flatnonzero(new_key)
    sizes = np.diff(np.append(starts, len(order)))
    count = np.cumsum(new)
    rank = count - np.repeat(count[starts], sizes)
    several = np.maximum.reduceat(rank, starts) > 0
    if across:
        several |= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    return order, earlier, np.repeat(several, sizes), rank


def deal(pieces: Pieces, slots: int, across: bool, once: bool = False) -> Iterator[dict]:
    """Rows that carry a batch's pieces to the slots of their fingerprints.

    ``once`` tells each block of documents of a settled piece once, however
    many of the block's documents in this batch hold it.
    """
    if not len(pieces.key):
        return
    order, earlier, several, rank = settle(pieces, across)
    pieces = pieces.take(order)
    state = np.where(earlier, COVERED, OPEN).astype(np.uint8)
    # Two contents are enough to tell a key's slot that it has several.
    ask = ~earlier & (rank < 2)
    known = earlier | (rank >= 2) | (several & across)
    slot = (mix(pieces.key) % np.uint64(slots)).astype(np.int64)
    asked = np.flatnonzero(ask)
    asked = asked[np.lexsort((pieces.at[asked], pieces.doc[asked], slot[asked]))]
    for part in np.split(asked, np.flatnonzero(np.diff(slot[asked])) + 1):
        if len(part):
            plain = np.array_equal(pieces.key[part], pieces.content[part])
            yield {
                "slot": int(slot[part[0]]),
                "key": pack(pieces.key[part]),
                "content": None if plain else pack(pieces.content[part]),
                **packed_places(pieces.take(part)),
                "state": None,
            }
    told = np.flatnonzero(known)
    if once and len(told):
        where = np.rec.fromarrays([pieces.key[told], pieces.doc[told] % slots])
        told = told[np.unique(where, return_index=True)[1]]
    if len(told):
        told = told[np.lexsort((pieces.at[told], pieces.doc[told]))]
        yield {
            "slot": int(pieces.doc[told[0]] % slots),
            "key": None,
            "content": None,
            **packed_places(pieces.take(told)),
            "state": pack(state[told]),
        }


def packed_places(pieces: Pieces) -> dict:
    return {
        "doc": pack(pieces.doc),
        "at": pack(pieces.at),
        "size": pack(pieces.size.astype(np.int32)),
    }


def judge(table: pa.Table, blocks: int, across: bool) -> pa.Table:
    """States of the pieces of one slot, packed for the blocks of documents."""
    asked = table.filter(table["key"].is_valid())
    told = table.filter(table["key"].is_null())
    key = unpack_all(asked["key"], np.uint64)
    plain = asked["content"].null_count == len(asked)
    content = key if plain else contents(asked)
    pieces = Pieces(key, content, *places(asked))
    order, earlier, several, _ = settle(pieces, across)
    keep = earlier | several
    chosen = pieces.take(order[keep])
    state = np.where(earlier[keep], COVERED, OPEN).astype(np.uint8)
    doc, at, size = (np.concatenate(x) for x in zip(chosen[2:], places(told), strict=True))
    state = np.concatenate([state, unpack_all(told["state"], np.uint8)])
    return by_block(doc, at, size, state, blocks)


def contents(table: pa.Table) -> np.ndarray:
    """Contents, which equal the keys in rows that leave them out."""
    parts = [unpack((c if c.is_valid else k).as_py(), np.uint64) for c, k in zip(table["content"], table["key"], strict=True)]
    return np.concatenate(parts)


def places(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return unpack_all(table["doc"], np.int64), unpack_all(table["at"], np.int64), unpack_all(table["size"], np.int32)


def by_block(doc, at, size, state, blocks: int) -> pa.Table:
    block = doc % blocks
    order = np.lexsort((at, doc, block))
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        if len(part):
            fields = (pack(x[part]) for x in (doc, at, size, state))
            rows.append((int(block[part[0]]), *fields))
    kinds = {"block": pa.int32(), "doc": pa.binary(), "at": pa.binary(), "size": pa.binary(), "state": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table({n: pa.array(c, t) for (n, t), c in zip(kinds.items(), columns, strict=True)})


PACKED_TYPE = pa.schema(
    [("slot", pa.int32())] + [(n, pa.binary()) for n in ("key", "content", "doc", "at", "size", "state")]
)


def as_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=PACKED_TYPE)


def earlier_pieces(packed: DataFrame, blocks: int, across: bool) -> DataFrame:
    """For each block of documents, which of its pieces occurred earlier."""
    return packed.groupBy("slot").applyInArrow(lambda table: judge(table, blocks, across), STATE_SCHEMA)
