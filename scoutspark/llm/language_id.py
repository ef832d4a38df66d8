"""Language identification in two steps: the family first, then the language.

Linear support vector machines decide between every two families, and then
between every two languages of the winning family.  Features are the shares of
hashed letter groups, so a text of any length is scored whole in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import TextBatch, held_out, labelled_sample, read_table, text_batches
from scoutspark.llm.windows import LOWER, NO_LETTERS

#: Labelled texts of each language that the classifier learns from.
LANGUAGE_ROWS = 400
FEATURE_BITS = 15
BIAS_FEATURE = 0.1  #: value of the constant feature whose weight is the bias
UNDETERMINED = "und"
#: Families of ISO 639-1 codes; a language that isn't listed is its own family.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn ur pa mr gu ne",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


class Separator(NamedTuple):
    """A linear separator of two classes: positive values speak for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


def letter_groups(batch: TextBatch) -> np.ndarray:
    """A feature number for each byte: it and the two before, letters only."""
    letters = np.where(NO_LETTERS, 32, LOWER)[batch.text].astype(np.uint32)
    last = np.concatenate([np.full(2, 32, np.uint32), letters])
    code = letters + last[1:-1] * np.uint32(257) + last[:-2] * np.uint32(66049)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def separate(
    features: np.ndarray, products: np.ndarray, labels: np.ndarray, yes: str, no: str, rounds: int = 30
) -> Separator:
    """Fit a linear support vector machine by dual coordinate ascent.

    ``products`` holds the inner products of all rows, so that no pair of
    classes needs a copy of their features.  The bias is a constant feature.
    """
    rows = np.flatnonzero((labels == yes) | (labels == no))
    sign = np.where(labels[rows] == yes, 1.0, -1.0)
    products = products[np.ix_(rows, rows)] + BIAS_FEATURE**2
    # Both classes weigh the same, however many rows each has.
    limit = 100.0 * len(rows) / (2 * np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum()))
    share, value = np.zeros(len(rows)), np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            new = min(max(share[i] + (1 - sign[i] * value[i]) / products[i, i], 0), limit[i])
            if new != share[i]:
                value += (new - share[i]) * sign[i] * products[i]
                share[i] = new
    parts = np.zeros(len(labels), np.float32)
    parts[rows] = share * sign
    return Separator(yes, no, parts @ features, float((share * sign).sum() * BIAS_FEATURE**2))


def learn(sample: list[tuple[str, str]]) -> tuple[list[str], list[Separator]]:
    """Known languages, and separators of families and of languages within one."""
    languages = sorted({label for _, label in sample})
    table = pa.RecordBatch.from_pydict({"doc_id": range(len(sample)), "text": [text for text, _ in sample]})
    features = np.zeros((len(sample), 1 << FEATURE_BITS), np.float32)
    for batch in text_batches([table]):
        groups, start = letter_groups(batch), 0
        for row, length in zip(batch.ids, batch.lengths, strict=True):
            features[row] = np.bincount(groups[start : start + length], minlength=1 << FEATURE_BITS) / max(length, 1)
            start += length
    features *= 10  # shares are small; this keeps the bias in proportion
    products = (features @ features.T).astype(float)
    labels = np.array([label for _, label in sample], object)
    families = np.array([family_of(label) for label in labels], object)
    separators = [separate(features, products, families, a, b) for a, b in combinations(sorted(set(families)), 2)]
    for a, b in combinations(languages, 2):
        if family_of(a) == family_of(b):
            separators.append(separate(features, products, labels, a, b))
    return languages, separators


def family_of(language: str) -> str:
    return f"family {FAMILY_OF.get(language.lower().split('-')[0], language)}"


def decide(values: np.ndarray, separators: list[Separator], classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The class with most wins for each column, and the least sure of its wins."""
    wins, least = np.zeros((len(classes), values.shape[1])), np.full((len(classes), values.shape[1]), np.inf)
    for value, separator in zip(values, separators, strict=True):
        if separator.yes in classes and separator.no in classes:
            for name, margin in ((separator.yes, value), (separator.no, -value)):
                row = classes.index(name)
                wins[row] += (margin > 0) + 0.5 / (1 + np.exp(-np.clip(margin, -50, 50))) / len(classes)
                least[row] = np.minimum(least[row], margin)
    best = wins.argmax(0)
    return best, least[best, np.arange(values.shape[1])]


def predict(batches: Iterable[pa.RecordBatch], languages, separators) -> Iterator[pa.RecordBatch]:
    families = sorted({family_of(language) for language in languages})
    names = np.array([*languages, UNDETERMINED], object)
    for batch in text_batches(batches):
        if not languages:
            nothing = {"lang_pred": [UNDETERMINED] * len(batch.ids), "score": [0.0] * len(batch.ids)}
            yield pa.RecordBatch.from_pydict(nothing)
            continue
        groups = letter_groups(batch)
        starts = np.minimum(np.cumsum(batch.lengths) - batch.lengths, max(len(groups) - 1, 0))
        values = np.zeros((len(separators), len(batch.ids)))
        for row, separator in zip(values, separators, strict=True):
            if len(groups):
                sums = np.add.reduceat(separator.weights[groups].astype(float), starts)
                row[:] = 10 * sums / np.maximum(batch.lengths, 1) + separator.bias
        family, sure = decide(values, separators, families)
        chosen, margin = np.full(len(batch.ids), len(languages)), sure.copy()
        for number, name in enumerate(families):
            inside = [x for x in languages if family_of(x) == name]
            here = family == number
            best, close = decide(values[:, here], separators, inside)
            chosen[here] = np.array([languages.index(x) for x in inside])[best]
            margin[here] = np.minimum(sure[here], close)
        score = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
        yield pa.RecordBatch.from_pydict({"lang_pred": pa.array(names[chosen], pa.string()), "score": score})


def identify(documents: DataFrame, languages: list[str], separators: list[Separator]) -> DataFrame:
    """Documents with ``lang_pred`` and ``score`` (0 to 1, higher: surer).

    Null texts and texts without any letter are ``und`` with score 0.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.select(["doc_id", "text"])
            found = pa.Table.from_batches(predict([asked], languages, separators), PREDICTED).combine_chunks()
            for name in PREDICTED.names:
                column = found[name].combine_chunks()
                batch = batch.append_column(name, column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    found = documents.mapInArrow(add, f"{schema}, lang_pred string, score double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(known, F.col("score")).otherwise(0.0),
    })


PREDICTED = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the others' labels."""
    documents = read_table(spark, folder, "documents")
    labels = documents.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    languages, separators = learn(labelled_sample(documents, labels, rows=LANGUAGE_ROWS))
    found = identify(documents.select("doc_id", "text"), languages, separators)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
