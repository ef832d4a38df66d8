"""The filter audit against running every order of filters, on rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from scoutspark.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, part string, digest string, fails string"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": copied,
    }
    return {letter for letter, failed in tests.items() if failed}


def expected_steps(documents, labels):
    out = {}
    text = lambda row: row[1] or ""
    judged = {}
    for row in documents:
        copied = any(text(o) == text(row) and None not in (o[0], row[0]) and o[0] < row[0] for o in documents)
        good = any(i == row[0] and quality == 1 for i, quality, _ in labels)
        toxic = any(i == row[0] and value == 1 for i, _, value in labels)
        judged.setdefault(row[2] or "", []).append((failures(text(row), copied), good, toxic))
    for part, rows in judged.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[0]]
                left = [row for row in left if letter not in row[0]]
                removals[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in row[0] for row in rows) - len(gone),
                    sum(row[0] == {letter} for row in rows), sum(row[1] for row in gone), sum(row[2] for row in gone),
                ]
        for (name, order, step), values in out.items():
            if name == part:
                values.append(removals[order[step - 1]])
    return out


def test_steps_equal_running_every_order(spark):
    draw = random.Random(4)
    texts = [None, "", " \t ", "Short", "UPPER CASE", "a|b", "same words " * 150, "x" * 900]
    texts += [" ".join(draw.choices(["w%d" % i if i % 50 else "Q#" for i in range(400)], k=draw.choice([150, 250]))) for _ in range(12)]
    rows = [(i, draw.choice(texts), draw.choice(["s", "t", None, ""])) for i in range(160)]
    rows += rows[:6] + [(None, texts[3], "s"), (None, texts[3], "t"), (3000, texts[-1] + " é", "one")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in draw.choices(range(170), k=120)]
    table = spark.createDataFrame([(*row, "p", "d", "f") for row in rows], DOCUMENTS)
    found = filter_audit.filter_steps(table, spark.createDataFrame([*labels, (None, 1, 1)], LABELS)).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == expected_steps(rows, labels)
    assert len(found) == 600 * len({source or "" for _, _, source in rows})


def test_no_documents(spark):
    empty = filter_audit.filter_steps(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert empty.collect() == []
