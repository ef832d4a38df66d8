"""Find benchmark items in documents, edited copies included.

An item that occurs with at most ``e`` edits keeps one of ``e + 1`` pieces
unchanged.  All pieces are searched at once; where one is found, the item is
compared with the text around it by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table, texts, written

EDIT_SHARE = 0.05  #: allowed edits as a share of an item's characters
SHARD_BYTES = 4_000_000  #: benchmark text that one pass over the documents searches
HIT_SCHEMA = "doc_id long, item_id long, distance int, item_chars int, end_char long"


def normalised(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per document and item it holds, with the smallest edit distance.

    Empty items match nothing.  A benchmark beyond ``SHARD_BYTES`` is searched
    in several passes, one after the other, so that what a task and the driver
    hold stays bounded.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    found = None
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        wanted = [(row["item_id"], item) for row in part if (item := normalised(row["text"]))]
        hits = texts(documents).mapInPandas(lambda x, w=wanted: search(x, w, edit_share), HIT_SCHEMA)
        if shards > 1:
            hits = written(hits)
        found = hits if found is None else found.unionAll(hits)
    return found


def cut_pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length with their offsets."""
    bounds = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def search(frames: Iterable[pd.DataFrame], items: list[tuple[int, str]], edit_share: float) -> Iterator[pd.DataFrame]:
    pieces: dict[str, list[tuple[int, int]]] = {}
    budgets = [int(len(text) * edit_share) for _, text in items]
    for number, (_, text) in enumerate(items):
        for offset, piece in cut_pieces(text, budgets[number]):
            pieces.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True) if pieces else ():
            text = normalised(text)
            best: dict[int, tuple[int, int]] = {}
            checked: dict[int, int] = {}
            for last, (length, places) in automaton.iter(text):
                for number, offset in places:
                    item, edits = items[number][1], budgets[number]
                    start = max(0, last - length + 1 - offset - edits)
                    # Text up to here was compared already, with the same start.
                    if checked.get(number) == start or best.get(number, (1, 0))[0] == 0:
                        continue
                    checked[number] = start
                    distance, end = edit_distance(item, text[start : start + len(item) + 2 * edits])
                    if distance <= edits and distance < best.get(number, (edits + 1, 0))[0]:
                        best[number] = distance, start + end
            rows += [(doc_id, items[n][0], d, len(items[n][1]), end) for n, (d, end) in best.items()]
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "item_chars", "end_char"])


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where it ends.

    Myers' algorithm: one column of the table is held in two bit vectors.
    """
    if item in text:
        return 0, text.index(item) + len(item)
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    match: dict[str, int] = {}
    for place, letter in enumerate(item):
        match[letter] = match.get(letter, 0) | 1 << place
    plus, minus, score = full, 0, size
    best = size, 0
    for place, letter in enumerate(text, 1):
        equal = match.get(letter, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (~(horizontal | plus) & full), plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (~(vertical | up) & full), up & vertical
        best = min(best, (score, place))
    return best


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its edit distance."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
