"""Remove passages of words that documents with smaller ids hold already.

1. Confirm: every window of ``width`` words is represented by one short phrase
   inside it.  Phrases that two or more documents hold are recurring phrases.
2. Locate: the recurring phrases of each block of documents are compiled into
   an Aho-Corasick automaton, and the block's documents stream through it.
   A phrase is announced to a block once; the automaton finds every place.
3. Compare: the windows around those places are compared over the whole
   corpus, and words under a window that a smaller id holds are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm import exchange
from scoutspark.llm.common import TextBatch, block_count, near_ids, read_table, text_batches, texts, written
from scoutspark.llm.exchange import Pieces
from scoutspark.llm.spans import MARK_SHIFT, SPAN_SCHEMA, block_column, merge_spans, text_mark, with_spans
from scoutspark.llm.windows import anchored_runs, split_words

WIDTH = 50  #: shortest repeated passage, in words
PHRASE = 16  #: words of the phrase that represents a window


def repeated_passages(documents: DataFrame, width: int = WIDTH, phrase: int = PHRASE) -> DataFrame:
    """Word spans to remove: ``doc_id, mark, starts, ends``, for documents with any.

    Words lie between blanks, tabs and line ends and are compared as written.
    Repeats inside one document, or among rows with one ``doc_id``, stay.
    """
    documents = texts(documents)
    blocks = block_count(documents) | 1
    phrases = documents.mapInArrow(lambda x: deal_phrases(x, blocks, width, phrase), exchange.PACKED_SCHEMA)
    recurring = written(exchange.earlier_pieces(phrases, blocks, across=True))
    blocks_of_text = documents.withColumn("block", block_column(blocks))
    windows = (
        blocks_of_text.groupBy("block")
        .cogroup(recurring.groupBy("block"))
        .applyInArrow(lambda docs, found: deal_windows(docs, found, blocks, width, phrase), exchange.PACKED_SCHEMA)
    )
    found = exchange.earlier_pieces(windows, blocks, across=True)
    return found.groupBy("block").applyInArrow(lambda table: merge_spans(table, width), SPAN_SCHEMA)


def deal_phrases(batches: Iterable[pa.RecordBatch], slots: int, width: int, phrase: int) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = split_words(batch.text, batch.lengths)
        _, runs = anchored_runs(words.codes, words.counts, width, phrase)
        owner, at = word_places(batch, words.counts, runs.place)
        none = np.zeros(len(at), np.int32)
        pieces = Pieces(runs.anchor, runs.anchor, batch.ids[owner], at, none)
        yield from exchange.as_batches(exchange.deal(pieces, slots, across=True, once=True))


def word_places(batch: TextBatch, counts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document of each word position, and the position within it."""
    ends = np.cumsum(counts)
    owner = np.searchsorted(ends, positions, side="right")
    return owner, positions - (ends - counts)[owner] + (batch.marks() << MARK_SHIFT)[owner]


def deal_windows(documents: pa.Table, recurring: pa.Table, slots: int, width: int, phrase: int) -> pa.Table:
    """Windows around every place where a recurring phrase of the block stands."""
    rows: list[dict] = []
    doc, at, _ = exchange.places(recurring)
    if len(doc):
        batches = [(x, split_words(x.text, x.lengths)) for x in text_batches(documents.to_batches())]
        automaton, known = compile_phrases(batches, doc, at, phrase)
        for batch, words in batches:
            names, runs = anchored_runs(words.codes, words.counts, width, phrase)
            hit = np.zeros(len(words.codes), bool)
            hit[locate(automaton, known, words.codes, words.counts, phrase)] = True
            first, count = runs.first[hit[runs.place]], (runs.last - runs.first + 1)[hit[runs.place]]
            starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner, place = word_places(batch, words.counts, starts)
            none = np.zeros(len(starts), np.int32)
            pieces = Pieces(names[starts], names[starts], batch.ids[owner], place, none)
            rows.extend(exchange.deal(pieces, slots, across=True))
    return pa.Table.from_pylist(rows, schema=exchange.PACKED_TYPE)


def compile_phrases(batches, doc: np.ndarray, at: np.ndarray, phrase: int):
    """An automaton over word numbers, and the sorted codes that number words."""
    wanted = np.unique(np.rec.fromarrays([doc, at], names="doc,at"))
    found = []
    for batch, words in batches:
        starts = np.cumsum(words.counts) - words.counts
        keys = np.rec.fromarrays([batch.ids, batch.marks() << MARK_SHIFT], names="doc,at")
        ends = np.rec.fromarrays([batch.ids, (batch.marks() + 1) << MARK_SHIFT], names="doc,at")
        low, high = np.searchsorted(wanted, keys), np.searchsorted(wanted, ends)
        for start, key, a, b in zip(starts, keys, low, high, strict=True):
            if a < b:
                found.append(words.codes[start + wanted["at"][a:b, None] - key["at"] + np.arange(phrase)])
    phrases = np.unique(np.concatenate(found), axis=0)
    known = np.unique(phrases)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for numbers in (np.searchsorted(known, phrases) + 1).tolist():
        automaton.add_word(tuple(numbers), 1)
    automaton.make_automaton()
    return automaton, known


def locate(automaton, known: np.ndarray, codes: np.ndarray, counts: np.ndarray, phrase: int) -> np.ndarray:
    """Start positions of all phrases in the documents' words."""
    number = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    number = np.where(known[number] == codes, number + 1, 0)
    places: list[int] = []
    start = 0
    for count in counts.tolist():
        if count >= phrase:
            shift = start - phrase + 1
            places.extend(end + shift for end, _ in automaton.iter(tuple(number[start : start + count].tolist())))
        start += count
    return np.array(places, np.int64)


#: The words of a text, and those outside its spans, joined by one blank.
WORDS = r"btrim(regexp_replace(text, '[\\x20\\x09-\\x0D]+', ' '))"
KEPT = """
array_join(flatten(zip_with(
  array_insert(ends, 1, 0L), array_append(starts, bigint(size(words))),
  (a, b) -> slice(words, int(a) + 1, int(b - a)))), ' ')
"""


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the rest."""
    documents = read_table(spark, folder, "documents")
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = written(repeated_passages(documents))
    length = F.expr("aggregate(zip_with(starts, ends, (a, b) -> b - a), 0L, (x, y) -> x + y)")
    cut = (
        with_spans(near_ids(documents, spans), spans)
        .withColumn("words", F.split(F.expr(WORDS), " "))
        .select(
            F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark"), length.alias("removed"),
            F.sha2(F.expr(KEPT), 256).alias("rest"),
        )
        .distinct()
    )
    whole = documents.select("doc_id", text_mark().alias("mark"), F.expr(WORDS).alias("line")).select(
        "doc_id", "mark", F.sha2("line", 256).alias("digest"),
        F.expr("if(line = '', 0L, length(line) - length(replace(line, ' ', '')) + 1L)").alias("n_words"),
    )
    same = whole["doc_id"].eqNullSafe(cut["cut_id"]) & (whole["mark"] == cut["cut_mark"])
    return whole.join(cut, same, "left").select(
        "doc_id", "n_words", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest", "digest").alias("kept_sha256"),
    )
