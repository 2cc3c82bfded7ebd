"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order. A document's own most
frequent n-grams are compared with each profile: every n-gram adds the number of places by which
its ranks differ, or the full length of the profile where the profile lacks it. The language with
the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: n-grams of one to three letters; length of a language's profile and of a document's list.
LENGTHS, PROFILE, DOCUMENT = (1, 2, 3), 400, 300
#: Most labelled documents read for each language, and most characters counted at once.
SAMPLE, CHUNK = 2000, 1_000_000


def pieces(text: str, size: int = CHUNK) -> Iterator[str]:
    """`text` in pieces of at least `size` characters that end where a word ends."""
    at = 0
    while at < len(text):
        to = at + size
        while to < len(text) and text[to].isalpha():
            to += 1
        yield text[at:to]
        at = to


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as numbers, and how often each occurs.

    Letters are lower-cased; anything else separates words, and a word has a space at each end.
    """
    found, counts = [], []
    for part in map(str.lower, pieces(text)):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        kinds, place = np.unique(codes, return_inverse=True)
        letter = np.array([chr(c).isalpha() for c in kinds])
        codes = np.r_[32, np.where(letter[place], codes, 32), 32]
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        for n in LENGTHS:
            grams = codes[:len(codes) - n + 1].copy()
            for k in range(1, n):
                grams = (grams << 21) | codes[k:len(codes) - n + 1 + k]
            values, times = np.unique(grams[grams != 32], return_counts=True)
            found.append(values)
            counts.append(times)
    if not found:
        return np.array([], np.int64), np.array([], np.int64)
    values, place = np.unique(np.concatenate(found), return_inverse=True)
    return values, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def ranked(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, the smaller number first among equals."""
    return values[np.lexsort((values, -counts))[:size]]


def least_hashed(rows: DataFrame, sample: int, label: str = "lang") -> DataFrame:
    """doc_id and `label` of the `sample` rows of each label with the least hashes of their id.

    Rows are first counted by label and range of hashes, so only the ranges that hold the sample
    are sorted, however many rows a label has.
    """
    hashed = rows.select("doc_id", label, F.xxhash64("doc_id").alias("_hash")).withColumn("_range", F.shiftright("_hash", 54))
    before = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (hashed.groupBy(label, "_range").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .where(F.col("_before") < sample).select(label, "_range"))
    order = Window.partitionBy(label).orderBy("_hash", "doc_id")
    return (hashed.join(F.broadcast(ranges), [label, "_range"]).withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= sample).select("doc_id", label))


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, list[int]]:
    """The profile of each `lang` from `labelled` (doc_id, text, lang).

    Reads whole texts of at most `sample` documents a language, those with the least hashes of
    their id; null languages and texts are left out. The result has PROFILE numbers a language.
    """
    picked = least_hashed(labelled.where("lang is not null and text is not null"), sample)
    texts = labelled.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                values, counts = ngrams("\n".join(part["text"]))
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    total = texts.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = total.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in top.where(F.col("_n") <= PROFILE).orderBy("lang", "_n").select("lang", "gram").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_of(text: Column, profiles: Mapping[str, list[int]]) -> Column:
    """A struct (lang_pred, score) for `text`, from the text alone.

    score is 1 where the document ranks its n-grams as the profile does and 0 where it shares none
    with it. A null text or one without letters is 'und' with score 0, and so is every text if there
    are no profiles. Equal distances go to the first language by name, which is also what a text gets
    that shares nothing with any profile.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for x in langs for g in profiles[x]], np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def guess(text: str | None) -> tuple[str, float]:
        mine = ranked(*ngrams(text or ""), DOCUMENT)
        if not len(mine) or not langs:
            return "und", 0.0
        place = np.minimum(np.searchsorted(known, mine), len(known) - 1)
        there = ranks[:, np.where(known[place] == mine, place, len(known))]
        off = np.where(there < 0, PROFILE, np.minimum(np.abs(there - np.arange(len(mine))), PROFILE)).sum(axis=1)
        best = int(off.argmin())
        return langs[best], 1 - float(off[best]) / (PROFILE * len(mine))

    @F.pandas_udf("lang_pred string, score double")
    def guesses(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(t) for t in text], columns=["lang_pred", "score"])

    return guesses(text)


def held_out(docs: DataFrame) -> DataFrame:
    """`docs` plus `held_out`: a fifth of the documents, by the CRC-32 of their id, for testing."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of `docs` (doc_id, text, lang).

    Profiles are learnt from the labelled documents that are not held out. An empty table, or one
    without labels, has no languages and predicts 'und'. Repeated rows get the same language.
    """
    dealt = held_out(docs.select("doc_id", "text", "lang"))
    profiles = learn_profiles(dealt.where("not held_out"))
    guessed = dealt.select("doc_id", "held_out", language_of(F.col("text"), profiles).alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.lang_pred", "guess.score")
