"""Each stage of the corpus pipeline, on documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "source", "score"]


def words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(count))


def documents(spark, texts):
    rows = [(i, text, "s", 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


def kept(frame):
    assert frame.columns == COLUMNS
    return {row["doc_id"]: row["text"] for row in frame.collect()}


def test_one_of_near_copies_stays(spark, scratch_dir):
    text = words(1, 200)
    docs = documents(spark, [text, words(2, 200), text, f"{text} end", None, ""])
    assert sorted(kept(corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch_dir))) == [0, 1, 4, 5]


def test_repeated_passages_are_cut_where_they_come_again(spark, scratch_dir):
    passage, own = words(3, 60), words(4, 60)
    docs = documents(spark, [passage, f"{own}\n{passage}", passage, "short"])
    found = kept(corpus_pipeline.cut_repeated_passages(spark, docs, scratch_dir))
    assert {i: text.strip() for i, text in found.items()} == {0: passage, 1: own, 3: "short"}


def test_documents_with_benchmark_items_go(spark, scratch_dir):
    item = words(5, 40)
    edited = item.replace(item.split()[20], "other")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs = documents(spark, [f"{words(6, 50)} {item}", words(7, 90), f"{edited} {words(8, 50)}", None])
    assert sorted(kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir))) == [1, 3]


def test_mixing_keeps_texts_and_columns(spark, scratch_dir):
    texts = [words(i, 5) for i in range(200)]
    found = kept(corpus_pipeline.mix_to_weights(spark, documents(spark, texts), scratch_dir))
    assert 80 < len(found) < 180 and all(texts[i] == text for i, text in found.items())


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root):
    folder = str(data_root / "sf0.1")  # smaller samples have too few toxic texts to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {row["doc_id"]: row["toxic"] for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    stage = corpus_pipeline.drop_toxic(spark, docs, folder)
    left = {row["doc_id"] for row in stage.select("doc_id").collect()}
    share = lambda toxic: sum(i in left for i, t in labels.items() if t == toxic) / sum(t == toxic for t in labels.values())
    assert stage.columns == docs.columns
    assert share(0) == pytest.approx(1, abs=0.02) and share(1) < 0.2
