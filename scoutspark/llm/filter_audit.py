"""What each quality filter removes, for every order in which filters can run.

One pass over the documents notes which filters each of them fails and counts
documents per part of the corpus and set of failed filters.  These few counts
settle every order: a walk through all subsets of the filters, in Gray-code
order so that one filter is switched at a time, keeps how many documents
survive each subset.  A step of an order is the difference of two subsets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table

BLANKS = r"[ \t-\r]+"  #: what stands between words
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "[#$%&*|]"
COPY = "E"  #: the filter that compares documents with each other

COUNTS = ("rows", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that a text settles by itself, by the filter's letter."""
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    count, size = F.size(words), F.length(text)
    capitals = size - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * count,
        "C": 100 * capitals > 2 * size,
        "D": text.rlike(SYMBOLS),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters (``fails``, one bit each).

    Equal texts fail the same text filters, so copies are counted per text and
    part first, and a text that most documents share is no burden for one task.
    """
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fails = sum(
        (F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(text_filters(text).values())), F.lit(0)
    )
    judged = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), fails.alias("fails"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    flagged = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    per_id = flagged.groupBy(*kind, "doc_id").agg(F.count("*").alias("rows"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows")))
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0))
    copies = per_id.groupBy(*kind).agg(F.sum("rows").alias("rows"), first.alias("first"), nameless.alias("nameless"))
    # A text has one row here per part and label, whatever its number of copies.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    told = copies.withColumn("smallest", smallest).withColumn("originals", F.col("nameless") + F.when(
        F.col("first.doc_id") == F.col("smallest"), F.col("first.rows")
    ).otherwise(0))
    copy_bit = 1 << len(text_filters(text))
    both = F.explode(F.array(
        F.struct("fails", F.col("originals").alias("n")),
        F.struct((F.col("fails") + copy_bit).alias("fails"), (F.col("rows") - F.col("originals")).alias("n")),
    ))
    cells = told.select("part", "good", "toxic", both.alias("cell"))
    return cells.groupBy("part", "cell.fails").agg(
        F.sum("cell.n").alias("rows"),
        F.sum(F.col("cell.n") * F.col("good")).alias("good"),
        F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic"),
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters; row ``i`` of ``cells`` counts what fails the set ``i``.

    Each switch of one filter touches the cells that fail it: a cell leaves the
    survivors with its first active failure and returns with its last.
    """
    states = np.zeros_like(cells)
    failures = np.zeros(len(cells), int)
    running, subset = cells.sum(0), 0
    states[0] = running
    for step in range(1, len(cells)):
        switch = step & -step
        subset ^= switch
        hit = np.arange(len(cells)) & switch > 0
        if subset & switch:
            running = running - cells[hit & (failures == 0)].sum(0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + cells[hit & (failures == 0)].sum(0)
        states[subset] = running
    return states


def order_steps(part: pd.DataFrame, letters: str) -> pd.DataFrame:
    """Every step of every filter order over the counts of one part."""
    cells = np.zeros((1 << len(letters), len(COUNTS)), np.int64)
    cells[part["fails"]] = part[list(COUNTS)]
    states = survivors(cells)
    everything = len(cells) - 1
    rows, shares = [], dict.fromkeys(letters, 0)
    for order in permutations(letters):
        subset = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            removed, good, toxic = states[subset] - states[subset | bit]
            subset |= bit
            failing = states[0, 0] - states[bit, 0]
            only = states[everything ^ bit, 0] - states[everything, 0]
            rows.append(("".join(order), step, states[subset, 0], removed, failing - removed, only, good, toxic))
            shares[letter] += removed
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    steps = pd.DataFrame(rows, columns=names)
    steps["shapley"] = [shares[order[step - 1]] for order, step in zip(steps["filter_order"], steps["step"], strict=True)]
    steps.insert(0, "part", part["part"].iloc[0])
    return steps


def filter_steps(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, zeros included.

    The filters: A, fewer than 200 words; B, fewer than half of the words
    distinct; C, more than 2 % capitals A-Z; D, any of ``#$%&*|``; E, the same
    text as a document with a smaller id, in any part.  A part is a source; a
    null source counts as empty text, and so does a null text.  ``kept``
    documents are left after a step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail
    no other filter; ``good_lost`` and ``toxic_lost`` are removed ones labelled
    so; ``shapley`` is what the filter removes, summed over all orders.

    Repeated rows each count and aren't copies of each other; a null id is not
    smaller than any other.  A document with several labels has all of them.
    An empty table gives no rows.
    """
    letters = "".join(text_filters(F.lit(""))) + COPY
    counts = failure_counts(documents, labels)
    return counts.groupBy("part").applyInPandas(lambda part: order_steps(part, letters), STEPS)


def document_filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder, by source."""
    return filter_steps(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
