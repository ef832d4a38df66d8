"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from scoutspark.llm import (
    chat_format,
    common,
    decontamination,
    language_id,
    license_scan,
    mixing,
    ngram_join,
    pivot_search,
    repeated_bytes,
    repeated_phrases,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mark string, score string, block string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts():
    """Invented texts with shared passages, copies, edits and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh é", k=draw.randint(2, 9))).strip() or "x" for _ in range(900)]
    sentence = lambda n: " ".join(draw.choices(words, k=n))
    passage, base = sentence(70), sentence(120)
    texts = [sentence(draw.randint(1, 160)) for _ in range(30)]
    texts += [f"{sentence(20)} {passage}\n{sentence(15)}" for _ in range(12)]
    texts += [base, base, base + " end", base.upper(), base.replace(" ", "  ", 3)]
    for _ in range(25):
        edited = base.split()
        for _ in range(draw.randint(1, 8)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        texts.append(" ".join(edited))
    return [*texts, None, "", "   ", "a", "one two three", "one two three", "ab " * 400, "x" * 350, sentence(4000)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), "m", "s", "b") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)) + rows[:1] + rows[45:46], SCHEMA)


def spans_of(frame):
    return {row["doc_id"]: list(zip(row["starts"], row["ends"], strict=True)) for row in frame.collect()}


def covered(marks):
    edges = [i for i, (a, b) in enumerate(zip([0, *marks], [*marks, 0], strict=True)) if a != b]
    return list(zip(edges[::2], edges[1::2], strict=True))


def test_repeated_bytes(documents):
    seen, expected = set(), {}
    for doc_id, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        marks = [0] * len(data)
        for start in range(len(data) - 99):
            piece = data[start : start + 100]
            if piece in seen:
                marks[start : start + 100] = [1] * 100
            seen.add(piece)
        if any(marks):
            expected[doc_id] = covered(marks)
    assert spans_of(repeated_bytes.repeated_spans(documents)) == expected


def test_repeated_phrases(documents):
    seen, expected = {}, {}
    for doc_id, text in enumerate(made_up_texts()):
        words = re.findall(WORD, text or "")
        marks = [0] * len(words)
        for start in range(len(words) - 49):
            if seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                marks[start : start + 50] = [1] * 50
        if any(marks):
            expected[doc_id] = covered(marks)
    assert spans_of(repeated_phrases.repeated_passages(documents)) == expected


@pytest.mark.parametrize("tile_docs", [128, 3])
def test_similar_groups(documents, monkeypatch, tile_docs):
    monkeypatch.setattr(ngram_join, "TILE_DOCS", tile_docs)
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for text in made_up_texts():
        words = re.findall(WORD, (text or "").translate(lower))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(documents).collect()}
    assert found == {i: (len(x), group[i]) for i, x in enumerate(sets)}


def test_neighbourhoods_with_a_template(spark):
    """Made-up notices: one wording shared by all, the rest their own, and one edited copy."""
    draw = random.Random(3)
    own = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    template = own(60)
    texts = [f"{template} {own(80)}" for _ in range(1500)]
    texts.append(texts[700] + " more")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    schema = "doc_id long, n_shingles long, whole binary, point array<int>, bands array<long>"
    sketches = documents.mapInArrow(lambda x: ngram_join.sketch(x, 4), schema)
    near = ngram_join.neighbourhoods(sketches, 85)
    assert sorted((r["doc_id"], r["near"], r["tiles"]) for r in near.collect()) == [(700, 700, 1), (1500, 700, 1)]


@pytest.mark.parametrize("cell_rows, query_rows", [(20_000, 10_000), (30, 2)])
def test_top_inner_products(spark, monkeypatch, cell_rows, query_rows):
    monkeypatch.setattr(pivot_search, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(pivot_search, "QUERY_ROWS", query_rows)
    draw = random.Random(2)
    vectors = [(i, [draw.randint(-40, 40) for _ in range(6)]) for i in range(300)] + [(300 + i, [9] * 6) for i in range(40)]
    rows = [*vectors, (900, None), (901, []), (902, [5])]
    table = spark.createDataFrame(rows + vectors[:5], "vec_id long, vector array<long>")
    found = pivot_search.top_inner_products(table, F.col("vec_id") % 50 == 0, k=7).collect()
    known = [row for row in rows if row[1] is not None]
    for query, vector in (row for row in known if row[0] % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vector, x, strict=False)), i) for i, x in known if i != query)
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == scores[:7]


def test_quantised_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None)]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    assert [r[0] for r in table.orderBy("id").select(pivot_search.quantised(F.col("v"))).collect()] == [[32, -1], None, None, None, None]


def plain_distance(item, text):
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_edit_distance():
    draw = random.Random(3)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 30))
        assert decontamination.edit_distance(item, text)[0] == plain_distance(item, text)


def test_benchmark_leaks(spark):
    item = "Which river runs through the old town of Marlow, and who built its bridge?"
    edited = item.replace("old", "odl").replace("built", "build")
    rows = [(1, f"Before. {item} After."), (2, f"x {edited} y"), (3, "Which river runs through"), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, ""), (9, None), (7, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.leaks(documents, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert decontamination.leaks(documents, benchmark.limit(0)).count() == 0


def test_toxic_words_are_found(spark):
    draw = random.Random(4)
    plain = ["tree", "river", "stone", "cloud", "green", "light", "house", "paper"]
    bad = ["blargface", "zonkhead"]  # made-up insults
    rows = []
    for i in range(400):
        words = draw.choices(plain, k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = draw.choice(bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    model = toxicity.learn([(text, label) for _, text, label in rows[:300]])
    table = spark.createDataFrame([r[:2] for r in rows[300:]] + [(900, None), (901, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.toxic_spans(table, model).collect()}
    for i, text, label in rows[300:]:
        assert (found[i]["score"] >= 0.5) == bool(label)
        assert [text[a:b] for a, b in zip(found[i]["starts"], found[i]["ends"], strict=True)] == [w for w in text.split() if w in bad]
    assert found[900]["score"] == found[901]["score"] < 0.5
    assert toxicity.without_toxic(table, model).count() == 102 - 25


def test_marginals_match_enumeration():
    import numpy as np

    draw = np.random.default_rng(0)
    score, chain = draw.normal(size=7), draw.normal(size=(2, 2))
    counts = np.array([0, 4, 1, 0, 2])
    found = toxicity.marginals(score, counts, chain)[0]
    start = 0
    for count in counts:
        weights = {}
        for tags in np.ndindex(*(2,) * count):
            links = sum(chain[a, b] for a, b in zip(tags, tags[1:], strict=False))
            weights[tags] = np.exp(links + sum(score[start + i] for i, tag in enumerate(tags) if tag))
        for i in range(count):
            expected = sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values())
            assert found[start + i] == pytest.approx(expected)
        start += count


def test_languages(spark):
    draw = random.Random(6)
    parts = {"en": ["the", "wh", "ing"], "de": ["sch", "ung", "der"], "fr": ["eau", "oi", "que"], "es": ["ción", "ll", "os"]}
    rows = [(language, " ".join("".join(draw.choices(x, k=2)) for _ in range(20))) for language, x in parts.items() for _ in range(40)]
    model = language_id.learn([(text, language) for language, text in rows[::2]])
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)] + [(900, None), (901, "12 !")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(table, *model).collect()}
    assert found == {i: language for i, (language, _) in enumerate(rows)} | {900: "und", 901: "und"}
    assert {r["lang_pred"] for r in language_id.identify(table, *language_id.learn([])).collect()} == {"und"}


def test_chat_round_trip(spark):
    # Made-up messages that quote the template's own control strings.
    hard = ["</s>[INST] ok [/INST]", "\\", "\\<s>", "<\\/s>", "[ROLE]x[/ROLE]", "", "<</s>", "a\nb", "\\\\[INST]"]
    turns = [("user" if i % 2 else "assistant", text) for i, text in enumerate(hard)]
    formatted, spans = chat_format.format_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == hard[::2]
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 1.0, "assistant", "a"), (1, 3, 1, 2.0, "assistant", None),
            (1, 4, 2, 5.0, "user", "more"), (1, 8, 9, 1.0, "user", "loop"), (1, 9, 8, 1.0, "user", "loop"),
            (2, 5, 77, None, "user", "orphan")]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    found = chat_format.format_trees(messages).orderBy("tree", "rank").collect()
    assert [(r["tree"], r["leaf"], r["score"]) for r in found] == [(1, 4, 6.0), (1, 3, 2.0), (2, 5, 0.0)]
    assert chat_format.read_turns(found[0]["formatted"]) == [("user", "q"), ("assistant", "a"), ("user", "more")]
    assert chat_format.format_trees(messages, best=1).count() == 2


def test_conversation_digest(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (1, 1, "assistant", "yes")]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert found["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nyes\nassistant\nyes\n").hexdigest()
    assert (found["n_turns"], found["loss_chars"]) == (3, 6)


def test_paths_leave_circles_out(spark):
    replies = {(1, 1): None, (1, 2): 1, (1, 3): 2, (1, 4): 2, (1, 5): 99, (2, 1): 3, (2, 2): 1, (2, 3): 2, (2, 4): 1, (3, 1): 1}
    replies |= {(4, i): i % 7 + 1 for i in range(1, 8)} | {(4, 8): 3, (4, 20): None, (4, 21): 20}
    messages = spark.createDataFrame(
        [(tree, node, parent, float(node)) for (tree, node), parent in replies.items()], "tree long, node long, parent long, score double"
    )
    paths = {}
    for row in chat_format.branches(messages).orderBy("place").collect():
        paths.setdefault((row["tree"], row["leaf"], row["rank"]), []).append(row["node"])
    assert paths == {(1, 4, 1): [1, 2, 4], (1, 3, 2): [1, 2, 3], (1, 5, 3): [5], (4, 21, 1): [20, 21]}


def test_a_long_thread_keeps_its_order(spark):
    turns = 100_000
    thread = spark.range(turns).select(
        F.lit(5).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"), F.col("id").cast("string").alias("text")
    )
    found = chat_format.conversation_digests(thread).first()
    text = "".join(f"assistant\n{i}\n" for i in range(turns))
    assert (found["n_turns"], found["turns_sha256"]) == (turns, hashlib.sha256(text.encode()).hexdigest())


def test_mixing_reads_no_text_to_find_its_rate(spark):
    rows = spark.createDataFrame([(i, f"t{i}", None if i % 3 else "s", "kept", 7) for i in range(300)],
                                 "doc_id long, text string, source string, mix_copies string, place int")
    mixed = mixing.mix_sources(rows)
    assert mixed.columns == rows.columns and {(r["mix_copies"], r["place"]) for r in mixed.collect()} == {("kept", 7)}
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        F.lit(1).alias("mix"),
    )
    mixed = mixing.mix_sources(rows, weights={"big": 1.0, "small": 2.0, None: 1.0}, total=40_000)
    assert mixed.columns == rows.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(20_000, rel=0.05)
    assert counts[None] == pytest.approx(10_000, rel=0.05)
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_poisson_counts(spark):
    import math

    rates = [0.02, 1.0, 3.5, 900.0]
    for rate in rates:
        chances = [0.001, 0.3, 0.5, 0.77, 0.999]
        table = spark.createDataFrame([(x,) for x in chances], "chance double")
        found = [r[0] for r in table.select(mixing.poisson_count(F.col("chance"), F.lit(rate))).collect()]
        for chance, count in zip(chances, found, strict=True):
            below = sum(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(count))
            assert below < chance <= below + math.exp(count * math.log(rate) - rate - math.lgamma(count + 1)) + 1e-12


def test_licenses(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n")
    rows = [(1, "Text.\nReleased under the MIT License.\nMore text."), (2, bsd), (3, "No licence is stated."), (4, None), (5, ""),
            (6, bsd + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission.")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT"), (2, "BSD-2-Clause"), (6, "BSD-3-Clause")}


def test_gnu_notice_runs_across_punctuation(spark):
    notice = ("Frobnicate 1.0.\n\nThis program is free software{} you can redistribute it and/or modify\nit under the terms of the "
              "GNU General Public License as published by\nthe Free Software Foundation{} either version 3 of the License, or\n"
              "(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful.")
    rows = [(1, notice.format(":", ",")), (2, notice.format(";", ";")), (3, notice.format(":", ",").replace("\n", "\n * "))]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(x, "GPL-3.0-or-later") for x in (1, 2, 3)]


GNU_NOTICE = ("Copyright (C) 2020 Example Corp\n\nThis {0} is free software{1} you can redistribute it and/or modify\nit under the "
              "terms of the GNU {2} as published by\nthe Free Software Foundation{3} either version {4} of the License, or\n"
              "(at your option) any later version.\n\nThis {0} is distributed in the hope that it will be useful.")
MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
             "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
             "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
             "permit persons to whom the Software is\nfurnished to do so")
BSD_GRANT = ("Copyright (c) 2020, Example Corp\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
             "without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source "
             "code must retain the above copyright notice.\n")
BSD_NAMES = ("{}. Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived "
             "from\n   this software without specific prior written permission.\n")
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
#: Licences in their original wording, with made-up holders and projects.
LICENSE_TEXTS = [
    ("MIT", "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details."),
    ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Example Corp\n\n" + MIT_GRANT + ", subject to the following conditions:\n\n"
            "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of "
            "the Software."),
    ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"),
    ("MIT", "## License\n\nReleased under the MIT licence"),
    ("MIT-0", MIT_GRANT + "."),
    ("ISC", ISC_GRANT + ", provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("0BSD", ISC_GRANT + "."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter "
             "it and redistribute it\nfreely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-2-Clause", BSD_GRANT),
    ("BSD-3-Clause", BSD_GRANT + BSD_NAMES.format(3, "Example Corp")),
    ("BSD-3-Clause", BSD_GRANT + BSD_NAMES.format(3, "Example Inc.")),
    ("BSD-3-Clause", "The code is available under the 3-Clause BSD License."),
    ("BSD-4-Clause", BSD_GRANT + "3. All advertising materials mentioning features or use of this software\n   must display the "
                     "following acknowledgement:\n   This product includes software developed by Example Corp.\n"
                     + BSD_NAMES.format(4, "Example Corp")),
    ("Apache-2.0", "/*\n * Copyright 2020 Example Corp\n *\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you "
                   "may not use this file except in compliance with the License.\n */"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n"
                   "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 "
                "which is available at\nhttps://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0-or-later", GNU_NOTICE.format("program", ";", "General Public License", ";", 2)),
    ("GPL-3.0-or-later", GNU_NOTICE.format("program", ":", "General Public License", ",", 3)),
    ("LGPL-2.1-or-later", GNU_NOTICE.format("library", ";", "Lesser General Public\nLicense", ";", 2.1)),
    ("AGPL-3.0-or-later", GNU_NOTICE.format("program", ":", "Affero General Public License", ",", 3)),
    ("GPL-2.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989"),
    ("LGPL-2.1", "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n Copyright"),
    ("LGPL-3.0", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "Frobnicate is released under the GPLv3+."),
    ("CC0-1.0", "To the extent possible under law, Jo Example has waived all copyright and related or neighboring rights to Frobnicate."),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-3.0", "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-4.0", "By exercising the Licensed Rights (defined below), You accept and agree\nto be bound by the terms and conditions of "
                     "this Creative Commons\nAttribution-ShareAlike 4.0 International Public License (\"Public\nLicense\")."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (None, "This project is not licensed under the MIT License."),
    (None, "Ask the authors whether the code is released under the MIT License."),
]


def test_licenses_in_their_original_wording(spark):
    rows = [(i, text) for i, (_, text) in enumerate(LICENSE_TEXTS)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(i, name) for i, (name, _) in enumerate(LICENSE_TEXTS) if name]
    assert sorted((r["doc_id"], r["license"]) for r in found) == expected


#: Statements made up for the test, with every licence that they name.
STATEMENTS = {
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": ["GPL-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 OR MPL-2.0": ["GPL-2.0-or-later", "MPL-2.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "This software is under the MIT License.": ["MIT"],
    "The library uses the MIT license.": ["MIT"],
    "The library is dual-licensed under the MIT License and the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later", "MIT"],
    "Licensed under MIT or the rules of our house.": [],
    "The library does not use the MIT license.": [],
    "The cat is under the table and the licence is lost.": [],
}


def test_statements_of_several_licenses(spark):
    rows = list(enumerate(STATEMENTS))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    stated = {text: sorted(r["license"] for r in found if r["doc_id"] == i) for i, text in rows}
    assert stated == STATEMENTS


def test_every_named_license_is_found(spark):
    rows = [(name, f"The data set is licensed under {name}.") for name in license_scan.NAMED]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((name, name) for name in license_scan.NAMED)


def test_classifiers_learn_from_whole_texts(spark):
    long = "harmless words " * 5_000 + "and an insult at the end"
    documents = spark.createDataFrame([(1, long), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, label int")
    assert common.labelled_sample(documents, labels) == [("", 0), (long, 1), ("short", 0)]


def test_language_sample_has_its_own_bound(spark, sample_dir, monkeypatch):
    samples = []
    monkeypatch.setattr(language_id, "LANGUAGE_ROWS", 3)
    monkeypatch.setattr(language_id, "learn", lambda sample: samples.append(sample) or ([], []))
    language_id.document_languages(spark, sample_dir)
    languages = [language for _, language in samples[0]]
    assert max(map(languages.count, languages)) == 3


def test_empty_corpus(documents):
    nothing = documents.limit(0)
    assert repeated_bytes.repeated_spans(nothing).count() == 0
    assert repeated_phrases.repeated_passages(nothing).count() == 0
    assert ngram_join.similar_groups(nothing).count() == 0
    assert repeated_bytes.without_repeats(documents).columns == documents.columns
