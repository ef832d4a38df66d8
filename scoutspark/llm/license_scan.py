"""Recognise licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences: plain statements that name a licence, and sentences of the licences'
own texts.  The identifiers found, in text order, are then matched against
rules that say which sentences make up which licence, in which order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark.llm.common import read_table

#: Licences that a statement such as "licensed under ..." can name.
NAMED = [
    "MIT", "MIT-0", "ISC", "0BSD", "Zlib", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "Apache-2.0",
    "BSL-1.0", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0",
    *[f"{name}{later}" for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
      for later in ("", "-or-later")],
    *[f"CC-{kind}-{version}" for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
      for version in ("1.0", "2.0", "2.5", "3.0", "4.0")],
]

#: Sentences of licence texts by identifier, lower case with single blanks.
SENTENCES = {
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all "
        "copies or substantial portions of the software",
    ],
    "mit-0-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so"
    ],
    "isc-grant": [
        f"permission to use copy modify {either} distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
        for either in ("and", "and or")
    ],
    "0bsd-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted"
    ],
    "zlib-grant": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to "
        "alter it and redistribute it freely subject to the following restrictions"
    ],
    "unlicense-release": ["this is free and unencumbered software released into the public domain"],
    "apache-2-terms": ["you may not use this file except in compliance with the license"],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ],
    "bsd-advertising": [
        f"all advertising materials mentioning features or use of this software must display the following {word}"
        for word in ("acknowledgement", "acknowledgment")
    ],
    "bsd-no-endorsement": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
}


def plain_name(name: str) -> str:
    """A licence's name as ``NAME_WORDING`` leaves it."""
    return re.sub(r"(?<=\d) 0\b", "", re.sub("[^a-z0-9]+", " ", name.lower().replace("-clause", "")))


def stated(name: str) -> str:
    """Identifier of the statement that names a licence."""
    return plain_name(name).replace(" ", "-") + "-licensed"


SENTENCES |= {stated(name): [f"licensed under {plain_name(name)}"] for name in NAMED}

#: Licences and the sentences that state them, in order; others may stand between.
RULES = [
    *[(name, [stated(name)]) for name in NAMED],
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT-0", ["mit-0-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-release"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-no-endorsement"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-advertising", "bsd-no-endorsement"]),
]
#: Licences whose sentences belong to a fuller one, which counts if it was found as well.
PART_OF = {"BSD-2-Clause": ["BSD-3-Clause", "BSD-4-Clause"], "BSD-3-Clause": ["BSD-4-Clause"]}

#: Every known sentence holds one of these.
LIKELY = (
    r"(?i)licen[sc]|permission|permitted|waived|public\W+domain|advertising\W+materials|\bcc0\b|"
    r"(?:released|distributed|published|available|provided)\W+under\b"
)
#: Blanks after a full stop, or line ends that no running sentence crosses.
#: The notices of the GNU licences run on after their colons and semicolons,
#: and "v. 2.0" and "License: MIT" belong together.
SENTENCE_END = (
    r"(?<=[.!?:;])(?<!\b[vV]\.)(?<!(?i:license|licence|identifier):)\s++"
    r"(?!\W*+(?:you\W+(?:can|may)\W+redistribute|either\W+version)\b)|\n[^\p{L}\p{N}\n]*\n"
)

#: Words before a statement's verb; a denial or condition states no licence.
BEFORE = "(?:(?!(?:not|never|no|none|nothing|neither|if|whether) )[a-z0-9]+ ){0,40}?"
BEING = "(?:is|are|be) (?:(?!not |never )[a-z]+ ){0,3}?"
SUBJECT = f"(?:{BEFORE}{BEING})?"
ARTICLE = "(?:(?:either|any|both|one)(?: of)? )?(?:the |a |an |this )?"
#: Words between the licences of one statement; "or later" belongs to a name.
BETWEEN = " (?:and or|or|and) (?!conditions |at your option |any later|later|newer|higher)"
#: Variable parts of sentences, such as subjects and holders' names, and their plain form.
WORDING = [
    ("licence", "license"),
    # The notice, then the title, of the GNU licences; Apache's title has a date too.
    (r"^.*\byou (?:can|may) redistribute it and or modify it under the terms of (.+) as published by the free software "
     r"foundation(?: either)?( version [0-9 ]+ of the license)?(?: or)?(?: at your option)?( any later version)?$",
     "licensed under $1$2$3"),
    (r"^((?:gnu [a-z ]*general public|apache) license version [0-9 ]+?)(?: [12][0-9])? (?:january|february|june|november) "
     r"[0-9]{4}\b.*$", "licensed under $1"),
    (r"^((?:creative commons )?attribution[a-z ]* [0-9] [0-9] (?:international|unported|generic)(?: public license)?|"
     r"cc0 1 0 universal)$", "licensed under creative commons $1"),
    (r"^.* agree to be bound by the terms and conditions of this (creative commons .*?)(?: public license)+$",
     "licensed under $1"),
    (r"^to the extent possible under law .* waived all copyright and related or neighboring rights to .*$",
     "licensed under cc0"),
    (r"^(?:.*\bspdx license identifier|license) ", "licensed under "),
    (rf"^{SUBJECT}(?:licensed|released|distributed|published|available|provided|subject) (?:under|to) {ARTICLE}"
     rf"(?:terms (?:and conditions )?of {ARTICLE})?", "licensed under "),
    (rf"^{BEFORE}(?:{BEING}under|uses?|using|carries|carry|has|have) {ARTICLE}(?=[a-z0-9 ]*\blicense)", "licensed under "),
    (r"^.*\b(?:nor the names of [a-z ]*contributors may|the name of .* may not) be used to endorse",
     "nor the names of its contributors may be used to endorse"),
]
#: An exception to a licence, which leaves its name as it is.
EXCEPTION = r" with [a-z0-9 ]*?(?:exception|note)s?\b(?: [0-9]+)*"
#: The same for the names of licences in statements.
NAME_WORDING = [
    (r"(?<=.) (?:the license|see .*|https? .*|which .*|as (?:found|described|stated) .*|you may .*)$", ""),
    (r" of the license\b", ""),
    (r"\b(?:or )?(?:at your option )?(?:any later(?: version)?|later version|newer|higher)\b", "or later"),
    (r" at your option\b", ""),
    (r"\b(?:lesser|library) general public\b", "lgpl"),
    (r"\baffero general public\b", "agpl"),
    (r"\bgeneral public\b", "gpl"),
    (r"\bmozilla public\b", "mpl"),
    (r"\beclipse public\b", "epl"),
    (r"\bboost software\b", "bsl"),
    (r"\b(?:creative commons )+(?:cc0|zero)\b", "cc0"),
    (r"\b(?:creative commons )+", "cc "),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\b(?:3 clause|three clause|new|modified|revised) bsd\b", "bsd 3"),
    (r"\b(?:2 clause|two clause|simplified) bsd\b", "bsd 2"),
    (r"(?<=gpl|mpl|epl)v?(?=[0-9])", " "),
    (r"\bv(?=[0-9])", ""),
    (r"\b(?:the|gnu|version|v|public|licenses?|international|unported|generic|universal|clause|only)\b", ""),
    (" +", " "),
    (r"(?<=[0-9]) 0\b", ""),
    (r"^under ([0-9 ]+?)( or later)? of (.+?) ?$", "under $3 $1$2"),
    (r"\bcc0 ?$", "cc0 1"),
    (r"(?<= )([a-z].*) \1 ?$", "$1"),
]


def reworded(words: Column, wording: list[tuple[str, str]]) -> Column:
    for pattern, plain in wording:
        words = F.regexp_replace(words, pattern, plain)
    return words


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single blanks, variable parts in their plain form."""
    later = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    return reworded(F.btrim(F.regexp_replace(later, "[^a-z0-9]+", " ")), WORDING)


def license_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)])
    sentences = F.filter(F.split(text, SENTENCE_END), lambda x: x.rlike(LIKELY))

    def pieces(sentence: Column) -> Column:
        # A sentence may run over several lines, or else lines may stand for themselves.
        whole = named(F.array(sentence), known)
        return F.when(F.size(whole) > 0, whole).otherwise(named(F.split(sentence, "\n"), known))

    return F.flatten(F.transform(sentences, pieces))


def named(sentences: Column, known: Column) -> Column:
    """Identifiers of those sentences that are known.

    A statement may name several licences; it counts if all of them are known.
    """
    start = "licensed under "

    def name(words: Column) -> Column:
        words = reworded(F.concat(F.lit("under "), words), NAME_WORDING)
        return F.element_at(known, F.concat(F.lit("licensed "), F.btrim(words)))

    def several(words: Column) -> Column:
        names = F.transform(F.split(words, BETWEEN), name)
        return F.when(F.forall(names, lambda x: x.isNotNull()), names).otherwise(F.array().cast("array<string>"))

    def identifiers(words: Column) -> Column:
        stated = F.regexp_replace(F.substr(words, F.lit(len(start) + 1)), EXCEPTION, "")
        one = F.when(words.startswith(start), name(stated)).otherwise(F.element_at(known, words))
        some = F.when(words.startswith(start) & words.rlike(BETWEEN), several(stated))
        return F.when(one.isNotNull(), F.array(one)).otherwise(F.coalesce(some, F.array().cast("array<string>")))

    return F.flatten(F.transform(F.transform(sentences, normalised), identifiers))


def licenses(found: Column) -> Column:
    """Licences whose rule the identifiers fulfil, in the order of the rules."""
    sequence = F.concat(F.lit("|"), F.array_join(found, "||"), F.lit("|"))

    def met(rule: list[str]) -> Column:
        return sequence.like("%" + "%".join(f"|{x}|" for x in rule) + "%")

    names = []
    for name, rule in RULES:
        stands = met(rule)
        for whole, other in RULES:
            if whole in PART_OF.get(name, []):
                stands &= ~met(other)
        names.append(F.when(stands, name))
    return F.array_distinct(F.array_compact(F.array(*names)))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, license, sentences`` for each licence that a document states.

    Documents without a licence, empty and null texts have no row.
    """
    likely = documents.where(F.col("text").rlike(LIKELY))
    found = likely.select("doc_id", license_sentences(F.col("text")).alias("sentences")).where(F.size("sentences") > 0)
    return found.select("doc_id", F.explode(licenses(F.col("sentences"))).alias("license"), "sentences")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return scan_licenses(read_table(spark, folder, "documents"))
