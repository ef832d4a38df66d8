"""Tag toxic words with a linear-chain conditional random field.

Every word is toxic or not.  Its own letters and its neighbours' tags decide,
so the model says where a text is toxic; the marginal probabilities of all its
words add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import TextBatch, held_out, labelled_sample, read_table, text_batches
from scoutspark.llm.windows import BASE, BYTE_CODES, LOWER, NO_LETTERS, mix, split_words

FEATURE_BITS = 18
PREFIXES = (4, 5, 6, 7)  #: word beginnings that count as features, in bytes
SURE = 18  #: test value above which a word's link with toxic documents isn't chance
SLOPE = 3.0  #: how fast a document's score rises around the cut
SPAN_CHANCE = 0.5  #: words with this marginal probability form toxic spans
BLOCK_WORDS = 100_000  #: words whose marginals training computes at once


class Model(NamedTuple):
    emission: np.ndarray  #: weight of each feature for the toxic tag
    bias: float
    chain: np.ndarray  #: weight of each pair of neighbouring tags
    slope: float  #: from the expected number of toxic words ...
    level: float  #: ... to the document's score


class Tokens(NamedTuple):
    features: np.ndarray  #: one column per kind of feature
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def tokens(batch: TextBatch) -> Tokens:
    """Words of letters, each with the hashes of itself and its beginnings."""
    text = LOWER[batch.text]
    words = split_words(text, batch.lengths, NO_LETTERS)
    kinds = [words.codes]
    padded = np.concatenate([text, np.zeros(max(PREFIXES), np.uint8)])
    code = np.zeros(len(words.starts), np.uint64)
    for place in range(max(PREFIXES)):
        inside = words.starts + place < words.ends
        code = code * np.uint64(BASE) + np.where(inside, BYTE_CODES[padded[words.starts + place]], np.uint64(0))
        if place + 1 in PREFIXES:
            kinds.append(mix(code + np.uint64(place)))
    features = np.stack([(x >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for x in kinds], 1)
    return Tokens(features, words.starts, words.ends, words.counts)


def forward(steps: np.ndarray) -> np.ndarray:
    """Tag weights after each step of a chain of 2 x 2 matrices, scaled to sum 1.

    The chain is cut into equal lanes that advance side by side as matrix
    products; then each lane starts from where the lane before it ended.
    """
    count = len(steps)
    length = max(1, int(np.sqrt(count)))
    lanes = -(-count // length)
    filled = np.concatenate([steps, np.broadcast_to(np.eye(2), (lanes * length - count, 2, 2))])
    a, b, c, d = np.ascontiguousarray(filled.reshape(lanes, length, 4).transpose(2, 1, 0))
    for i in range(1, length):
        p, q, r, s = a[i - 1], b[i - 1], c[i - 1], d[i - 1]
        a[i], b[i], c[i], d[i] = p * a[i] + q * c[i], p * b[i] + q * d[i], r * a[i] + s * c[i], r * b[i] + s * d[i]
        total = a[i] + b[i] + c[i] + d[i]
        a[i], b[i], c[i], d[i] = a[i] / total, b[i] / total, c[i] / total, d[i] / total
    begin = np.empty((2, lanes))
    x, y = 0.5, 0.5
    for lane, (p, q, r, s) in enumerate(zip(a[-1].tolist(), b[-1].tolist(), c[-1].tolist(), d[-1].tolist(), strict=True)):
        begin[:, lane] = x, y
        x, y = x * p + y * r, x * q + y * s
        x, y = x / (x + y), y / (x + y)
    zero, one = begin[0] * a + begin[1] * c, begin[0] * b + begin[1] * d
    out = np.stack([zero, one], -1).transpose(1, 0, 2).reshape(-1, 2)[:count]
    return out / out.sum(1, keepdims=True)


def marginals(score: np.ndarray, counts: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic tag for each word, and of each pair of tags before it."""
    emission = np.stack([np.ones(len(score)), np.exp(np.clip(score, -30, 30))], 1)
    emission /= emission.sum(1, keepdims=True)
    link = np.broadcast_to(np.exp(chain), (len(score), 2, 2)).copy()
    link[(np.cumsum(counts) - counts)[counts > 0]] = 1  # documents don't depend on each other
    ahead = forward(link * emission[:, None, :])
    back = np.ones((len(score), 2))
    turned = (link * emission[:, None, :])[:0:-1].transpose(0, 2, 1)
    back[:-1] = forward(turned)[::-1] if len(turned) else 1
    both = ahead * back
    before = np.concatenate([np.ones((1, 2)), ahead[:-1]])
    pairs = before[:, :, None] * link * (emission * back)[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs


def expected_tags(
    found: Tokens, emission: np.ndarray, bias: float, chain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``marginals`` of many documents, some at a time, with the pairs summed up."""
    ends = np.cumsum(found.counts)
    cuts = np.flatnonzero(np.diff(ends // BLOCK_WORDS)) + 1
    chance, seen = np.empty(len(found.features)), np.zeros((2, 2))
    start = 0
    for counts in np.split(found.counts, cuts):
        stop = start + int(counts.sum())
        if stop > start:
            score = emission[found.features[start:stop]].sum(1) + bias
            chance[start:stop], pairs = marginals(score, counts, chain)
            pairs[(np.cumsum(counts) - counts)[counts > 0]] = 0  # first words follow none
            seen += pairs.sum(0)
        start = stop
    return chance, seen


def label_words(found: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Words that explain why documents are labelled toxic.

    Labels mark whole documents.  A log-likelihood ratio test finds the words,
    and word beginnings, whose documents are toxic too often for chance.  The
    strongest go first and explain the toxic documents that hold them; only
    unexplained ones count for the next, so harmless words that stand beside
    an insult, or in many copies of one text, aren't blamed.
    """
    owner = np.repeat(np.arange(len(toxic)), found.counts)
    kinds, size = found.features.shape[1], 1 << FEATURE_BITS
    held = [np.unique((x.astype(np.int64) + k * size) * len(toxic) + owner) for k, x in enumerate(found.features.T)]
    feature, doc = np.divmod(np.concatenate(held), len(toxic))
    clean = np.bincount(feature[~toxic[doc]], minlength=kinds * size)
    feature, doc = feature[toxic[doc]], doc[toxic[doc]]
    open_docs, chosen = toxic.copy(), np.zeros(kinds * size, bool)
    while open_docs.any():
        yes = np.bincount(feature[open_docs[doc]], minlength=kinds * size)
        base = open_docs.sum() / (open_docs.sum() + (~toxic).sum())
        share = np.clip(yes / np.maximum(yes + clean, 1), 1e-9, 1 - 1e-9)
        ratio = 2 * (yes * np.log(share / base) + clean * np.log((1 - share) / (1 - base)))
        ratio[yes * (1 - base) < 8 * base * (clean + 0.5)] = 0
        if ratio.max() < SURE:
            break
        new = ratio > 0.8 * ratio.max()
        chosen |= new
        open_docs[doc[new[feature]]] = False
    return (chosen[found.features + np.arange(kinds) * size].any(1)) & toxic[owner]


def learn(sample: list[tuple[str, int]], rounds: int = 25, rate: float = 0.5) -> Model:
    """Fit the field to labelled words, then the score to labelled documents."""
    emission, chain, bias = np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), -3.0
    toxic = np.array([label == 1 for _, label in sample], bool)
    if not toxic.any() or toxic.all():
        return Model(emission, bias, chain, 0.0, 10.0 if toxic.any() else -10.0)
    table = pa.RecordBatch.from_pydict({"doc_id": range(len(sample)), "text": [text for text, _ in sample]})
    parts = [tokens(batch) for batch in text_batches([table])]
    found = Tokens(np.concatenate([p.features for p in parts]), None, None, np.concatenate([p.counts for p in parts]))
    tags = label_words(found, toxic).astype(np.int64)
    begins = np.zeros(len(tags), bool)
    begins[(np.cumsum(found.counts) - found.counts)[found.counts > 0]] = True
    follows = np.flatnonzero(~begins)
    seen = np.bincount(tags[follows - 1] * 2 + tags[follows], minlength=4).reshape(2, 2)
    squares, chain_squares = np.full(1 << FEATURE_BITS, 1e-3), np.full((2, 2), 1e-3)
    for _ in range(rounds):
        chance, pairs = expected_tags(found, emission, bias, chain)
        missing = tags - chance
        slope = sum(np.bincount(column, missing, 1 << FEATURE_BITS) for column in found.features.T) - 0.05 * emission
        squares += slope**2
        emission += rate * slope / np.sqrt(squares)
        slope = seen - pairs - 0.05 * chain
        chain_squares += slope**2
        chain += rate * slope / np.sqrt(chain_squares)
        bias += 0.1 * float(np.sign(missing.sum()))
    chance, _ = expected_tags(found, emission, bias, chain)
    return Model(emission, bias, chain, *fit_score(document_sums(chance, found.counts), toxic))


def document_sums(chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logarithm of the summed marginals per document.

    They are squared first, or else the tiny chances of a long text's many
    harmless words would add up.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.log(np.bincount(owner, chance**2, len(counts)) + 1e-2)


def logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -50, 50)))


def fit_score(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The cut that tells most documents apart, false alarms counting double."""
    order = np.argsort(sums, kind="stable")
    values = sums[order]
    caught = np.append(toxic[order][::-1].cumsum()[::-1], 0) / toxic.sum()
    alarms = np.append((~toxic[order])[::-1].cumsum()[::-1], 0) / (~toxic).sum()
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    real = np.concatenate([[True], np.diff(values) > 0, [True]])
    cut = edges[np.where(real, caught - 2 * alarms, -np.inf).argmax()]
    return SLOPE, float(-SLOPE * cut)


def tag(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        found = tokens(batch)
        score = model.emission[found.features].sum(1) + model.bias
        chance = marginals(score, found.counts, model.chain)[0] if len(score) else score
        value = logistic(model.slope * document_sums(chance, found.counts) + model.level)
        begin = np.repeat(np.cumsum(batch.lengths) - batch.lengths, found.counts)
        owner = np.repeat(np.arange(len(batch.ids)), found.counts)
        hit = np.flatnonzero(chance >= SPAN_CHANCE)
        new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)])[: len(hit)]
        last = np.append(np.flatnonzero(new)[1:], len(hit))[: new.sum()] - 1
        bounds = np.searchsorted(owner[hit[new]], np.arange(len(batch.ids) + 1)).astype(np.int32)
        spans = [found.starts[hit[new]] - begin[hit[new]], found.ends[hit[last]] - begin[hit[last]]]
        yield pa.RecordBatch.from_pydict({
            "score": value,
            "starts": pa.ListArray.from_arrays(pa.array(bounds), pa.array(spans[0], pa.int64())),
            "ends": pa.ListArray.from_arrays(pa.array(bounds), pa.array(spans[1], pa.int64())),
        })


TAGGED = pa.schema([("score", pa.float64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])


def toxic_spans(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, toxicity ``score`` and the byte offsets of toxic spans.

    Null and empty texts have no spans and the score of a text without toxic words.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches(tag([batch], model), TAGGED)
            columns = [found[name].combine_chunks() for name in TAGGED.names]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *TAGGED.names])

    schema = "doc_id long, score double, starts array<long>, ends array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(add, schema)


def without_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``limit``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches(tag([batch.select(["doc_id", "text"])], model), TAGGED)
            yield batch.filter(pa.array(found["score"].to_numpy() < limit))

    return documents.mapInArrow(keep, documents.schema)


def learned_model(documents: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels.toxic``, from documents that aren't held out."""
    labels = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")).distinct()
    return learn(labelled_sample(documents, labels.join(documents.select("doc_id"), "doc_id", "left_semi")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the offsets of its toxic spans."""
    documents = read_table(spark, folder, "documents")
    found = toxic_spans(documents, learned_model(documents, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "starts", "ends")
