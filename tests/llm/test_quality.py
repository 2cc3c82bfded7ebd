"""Quality scores: features against a plain count, and accuracy on documents held out from learning."""

import random
from collections import Counter

import numpy as np

from tessera.llm import quality


def test_features_do_not_depend_on_pieces():
    text = "ab  ab\tcdé fgh\n ij ij " * 9 + "日本 end"
    whole = Counter(np.concatenate(list(quality.features(text))).tolist())
    for chunk in (12, 31, 64):
        assert Counter(np.concatenate(list(quality.features(text, chunk))).tolist()) == whole
    size, words = len(text.encode()), len(text.split())
    assert sum(whole.values()) == words + words - 1 + sum(size - n + 1 for n in quality.RUNS)
    rows, shares = quality.counted(text)
    assert dict(zip(rows.tolist(), shares.tolist())) == {k: np.float32(v / sum(whole.values())) for k, v in whole.items()}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    syllables = ["ta", "ren", "lo", "ish", "um", "ka", "vel", "or"]

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    rows, marks = [], []
    for i in range(900):
        good, text = rng.random() < 0.6, prose(rng.randint(5, 120))
        if not good:
            junk = [text.upper() + "!!!", text.replace(" ", " $$ "), text + " buy" * 60]
            text = junk[i % 3]
        rows.append((i, text, "x", 1.0))
        marks.append((i, int(good)))
    rows += [(1000, None, None, None), (1001, "", "x", 1.0), (1002, " \n", "x", 1.0), (1003, "ta " * 500_000, "x", 1.0), (1004, "q" * 70_000, "x", 1.0), rows[0]]
    marks += [(5, None), (4000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double").repartition(4)
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    want = dict(marks[:900])
    held = [r for r in got if r["held_out"] and r["doc_id"] in want]
    assert len(held) > 120 and np.mean([r["predicted"] == want[r["doc_id"]] for r in held]) >= 0.95
    assert {r["score"] for r in quality.score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert quality.score_quality(docs.where("false"), labels).count() == 0
