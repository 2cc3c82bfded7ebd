"""Licence and rights notices, found by ordered signature rules.

A rule is an expression over the words of a text, with a label, a priority and a keyword without
which it cannot match. Keywords are looked for first, so that few texts meet few expressions.
Where a detection lies within another one of the same or a higher priority, it is suppressed.
Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_or_empty
from tessera.llm.spans import bind, places, running

#: Characters between words: ASCII but for letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases whose every occurrence counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences by label: an expression for the name as words, texts of which one stands wherever the name does,
# and the versions in use.
NAMES = {
    "apache": ("apache(?: software)?", (" apache",), ("1 0", "1 1", "2 0")),
    "mit": ("(?:mit|expat|x11)", (" mit ", " expat ", " x11 "), ()),
    "bsd": ("(?:new |modified |simplified )?bsd(?: [0-4] clause)?", (" bsd ",), ()),
    "isc": ("isc", (" isc ",), ()),
    "gpl": ("(?:gnu )?(?:general public|gpl)", (" general public", " gpl"), ("1", "2", "3")),
    "lgpl": ("(?:gnu )?(?:lesser general public|library general public|lgpl)", (" lesser general public", " library general public", " lgpl"), ("2", "2 1", "3")),
    "agpl": ("(?:gnu )?(?:affero general public|agpl)", (" affero general public", " agpl"), ("1", "3")),
    "gfdl": ("(?:gnu )?(?:free documentation|gfdl|fdl)", (" free documentation", " gfdl", " fdl"), ("1 1", "1 2", "1 3")),
    "mpl": ("(?:mozilla public|mpl)", (" mozilla public", " mpl"), ("1 0", "1 1", "2 0")),
    "epl": ("(?:eclipse public|epl)", (" eclipse public", " epl"), ("1 0", "2 0")),
    "eupl": ("(?:european union public|eupl)", (" european union public", " eupl"), ("1 1", "1 2")),
    "cddl": ("(?:common development and distribution|cddl)", (" common development and distribution", " cddl"), ("1 0", "1 1")),
    "cpl": ("common public", (" common public",), ("1 0",)),
    "artistic": ("(?:perl )?artistic", (" artistic",), ("1 0", "2 0")),
    "boost": ("boost(?: software)?", (" boost",), ("1 0",)),
    "zlib": ("(?:zlib|zlib libpng)", (" zlib ",), ()),
    "unlicense": ("(?:the )?unlicense", (" unlicense ",), ()),
    "wtfpl": ("(?:wtfpl|do what the fuck you want to public)", (" wtfpl", " do what the fuck you want to public"), ("2",)),
    "psf": ("(?:python software foundation|psf)", (" python software foundation", " psf"), ("2",)),
    "php": ("php", (" php",), ("3 0", "3 01")),
    "openssl": ("openssl", (" openssl ",), ()),
    "ofl": ("(?:sil )?(?:open font|ofl)", (" open font", " ofl"), ("1 0", "1 1")),
    "odbl": ("(?:open database|odbl)", (" open database", " odbl"), ("1 0",)),
    "ms-pl": ("(?:microsoft public|ms pl)", (" microsoft public ", " ms pl "), ()),
    "cc0": ("(?:creative commons zero|cc0)", (" creative commons zero", " cc0"), ("1 0",)),
    "cc-by": ("(?:creative commons attribution|cc by)", (" creative commons attribution", " cc by"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    "cc-by-sa": ("(?:creative commons attribution share ?alike|cc by sa)", (" creative commons attribution share", " cc by sa"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    "cc-by-nc": ("(?:creative commons attribution non ?commercial|cc by nc)", (" creative commons attribution non", " cc by nc"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    "cc-by-nd": ("(?:creative commons attribution no ?deriv(?:ative)?s?|cc by nd)", (" creative commons attribution no", " cc by nd"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    "cc-by-nc-sa": ("(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)", (" creative commons attribution non", " cc by nc sa"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    "cc-by-nc-nd": ("(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s?|cc by nc nd)", (" creative commons attribution non", " cc by nc nd"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
}

# Ways to refer to a licence: priority, keyword, and the words around its name.
NOTICES = (
    (4, "licen", "licen[sc]es? (?:is |are |type |name |id |identifier |expression |osi approved )?(?:the )?{name}"),
    (4, "licen", "{name} (?:dual )?licen[sc]ed"),
    (4, "terms", "(?:subject to|governed by|covered by|redistribute it and or modify it under|modify it under|used under) the terms (?:and conditions )?of (?:the |an? )?{name}"),
    (5, "spdx", "spdx license identifier {name}"),
    (4, "under", "(?:licen[sc]ed|released|distributed|published|available|provided|redistributed) (?:to you )?under (?:the )?(?:terms of )?(?:the |an? )?{name}"),
    (3, "licen", "{name} (?:open source )?(?:international |unported )?(?:public )?licen[sc]e"),
)

# Notices that name no licence: label, priority, keyword, expression.
OTHERS = (
    ("reserved", 2, "reserved", "all rights (?:are )?reserved"),
    ("reserved", 2, "reserved", "(?:some|no) rights reserved"),
    ("copyright", 1, "copyright", "copyright (?:c )?(?:1[89]|20)[0-9][0-9](?: (?:1[89]|20)[0-9][0-9])*"),
    ("copyright", 1, "copyright", "copyright (?:c )?(?:by|held by|owned by)"),
    ("public-domain", 3, "public domain", "(?:dedicated to|released into|placed in|in) the public domain"),
    ("permissive", 3, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("permissive", 3, "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("permissive", 3, "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("proprietary", 4, "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", 4, "permission", "(?:may not|must not|not to) be (?:reproduced|copied|distributed)(?: \\S+){0,12} without (?:\\S+ ){0,4}permission"),
    ("no-warranty", 1, "warrant", "(?:without warrant(?:y|ies)|without any warranty|as is without)"),
)


# Sentences of the licences' own texts and of the headers that they ask for: label, priority, keyword, expression.
HEADERS = (
    ("mit", 4, "permission notice", "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software"),
    ("bsd", 4, "endorse", "neither the names? of (?:\\S+ ){1,12}nor the names of (?:its|the|their) contributors may be used to endorse or promote products"),
    ("bsd", 4, "binary form", "redistributions in binary form must reproduce the above copyright notice this list of conditions"),
    ("isc", 4, "without fee", "for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache", 4, "compliance", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", 4, "free software foundation", "general public license as published by the free software foundation"),
    ("gpl", 4, "general public", "you should have received a copy of the gnu general public license along with"),
    ("lgpl", 5, "lesser", "you should have received a copy of the gnu lesser general public license along with"),
    ("agpl", 5, "affero", "you should have received a copy of the gnu affero general public license along with"),
    ("mpl", 4, "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", 4, "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", 4, "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("boost", 4, "accompanying", "boost software license version 1 0 see accompanying file"),
    ("unlicense", 4, "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", 4, "extent possible", "to the extent possible under law (?:\\S+ ){1,20}waived all copyright and related or neighboring rights"),
    ("ofl", 4, "font software", "this font software is licensed under the sil open font license"),
    ("wtfpl", 4, "what the fuck", "you just do what the fuck you want to"),
)

# GNU licences by their short names with a version, as in "gplv3".
SHORT = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2 1", "3"), "agpl": ("1", "3")}


@lru_cache(maxsize=1)
def rules() -> tuple[tuple[str, str, int, str, str], ...]:
    """All rules (licence, label, priority, keyword, expression); versions come before the plain name.

    Rules that name no licence have an empty one.
    """
    made = []
    for label, (name, _, versions) in NAMES.items():
        for priority, keyword, notice in NOTICES:
            for version in versions:
                said = f"(?:{name}(?: international| unported)?(?: public)?(?: licen[sc]e)?(?: version| v)? ?{version})"
                made.append((label, f"{label}-{version.replace(' ', '.')}", priority + 1, keyword, notice.format(name=said)))
            made.append((label, label, priority, keyword, notice.format(name=f"(?:{name})")))
        made += [(label, f"{label}-{version.replace(' ', '.')}", 4, "licen", f"(?:{name})(?: public)? licen[sc]e(?: version| v)? ?{version}") for version in versions]
    made += [(name, f"{name}-{version.replace(' ', '.')}", 3, f" {name}v{version}", f"{name}v{version}(?: 0)?(?: only| or later)?")
             for name, versions in SHORT.items() for version in versions]
    return tuple(made) + tuple(("", *rule) for rule in HEADERS + OTHERS)


def words_of(text: Column) -> Column:
    """The words of `text` with a space before each and one at the end; one space where it has none."""
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), f"{BETWEEN}+", " ")


def spaces(part: Column) -> Column:
    """How many spaces `part` has."""
    return F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" "), F.lit("")))


def detections(words: Column, low: Column) -> Column:
    """array<struct<start, end, label, priority>> of all rules' matches, counted in words.

    `low` is `words` in lower case. The rules of a licence are tried where its name occurs, and of
    these the ones whose keyword does.
    """
    groups: dict[str, list[Column]] = {}
    for family, label, priority, keyword, pattern in rules():
        groups.setdefault(family, []).append(F.struct(
            F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(keyword).alias("keyword"),
            F.lit(f"(?i) {pattern}(?= )").alias("pattern")))
    table = F.array(*(F.struct(F.array(*map(F.lit, NAMES[family][1] if family else (" ",))).alias("names"), F.array(*own).alias("rules"))
                      for family, own in groups.items()))
    named = F.filter(table, lambda g: F.exists(g["names"], lambda name: F.contains(low, name)))
    tried = F.filter(F.flatten(F.transform(named, lambda g: g["rules"])), lambda r: F.contains(low, r["keyword"]) & F.rlike(words, r["pattern"]))
    return F.flatten(F.transform(tried, lambda r: F.transform(places(words, r["pattern"], spaces), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), r["label"].alias("label"), r["priority"].alias("priority")))))


def unsuppressed(found: Column) -> Column:
    """Without detections that lie within another one of the same or a higher priority.

    Of equal intervals with equal priorities, the first label stays. In order of start, longest
    first, whatever covers a detection comes before it, so the farthest end so far tells.
    """
    order = F.array_sort(F.array_distinct(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("low"), d["label"].alias("label")))))

    def standing(all_: Column) -> Column:
        levels = F.sequence(F.lit(1), -F.array_min(F.transform(all_, lambda d: d["low"])))
        reach = F.transform(levels, lambda level: running(
            F.transform(all_, lambda d: F.when(-d["low"] >= level, -d["back"]).otherwise(-1)), F.greatest))
        return bind(reach, lambda far: F.filter(all_, lambda d, i: (i == 0) | (F.get(F.get(far, -d["low"] - 1), i - 1) < -d["back"])))

    kept = F.when(F.size(found) > 1, bind(order, standing)).otherwise(order)
    return F.transform(kept, lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), (-d["low"]).alias("priority")))


def licence_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, found) of `docs` (doc_id, text).

    `phrases` has the occurrences (start, end, label) of PHRASES and `found` the detections that
    stand, by word, from 0. A null text counts as empty. Rows are independent of each other.
    """
    none = F.array().cast("array<struct<start:int,end:int,label:string>>")

    def phrase(p: str, label: str) -> Column:
        found = F.transform(places(F.col("words"), F.lit(f"(?i) {p}(?= )"), spaces), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(label).alias("label")))
        return F.when(F.contains("low", F.lit(f" {p} ")), found).otherwise(none)

    words = docs.select("doc_id", words_of(text_or_empty(F.col("text"))).alias("words"))
    return words.withColumn("low", F.lower("words")).select(
        "doc_id", (spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.concat(*(phrase(p, label) for p, label in PHRASES.items())).alias("phrases"),
        detections(F.col("words"), F.col("low")).alias("found")).withColumn("found", unsuppressed(F.col("found")))


def licence_report(docs: DataFrame) -> DataFrame:
    """One row a document: how often and where the PHRASES stand, their labels, and all labels.

    `score` is the share of the text's words that lie in its longest detections, 1 at most.
    """
    phrases = F.col("phrases")
    labels = lambda spans: F.transform(spans, lambda s: s["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    covered = F.aggregate("found", F.lit(0), lambda a, s: a + s["end"] - s["start"])
    return licence_notices(docs).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["start"])).cast("long").alias("last_word"),
        listed(labels(phrases)).alias("base_labels"),
        listed(F.concat(labels(phrases), labels(F.col("found")))).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide(covered.cast("double"), F.col("n_words")), F.lit(0.0))).alias("score"))
