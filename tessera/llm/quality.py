"""Quality scores from supervised subword embeddings.

Words, pairs of neighbouring words and short runs of bytes are hashed to rows of an embedding table. A document is the mean
of its rows, and a softmax layer turns that mean into the chance of each label. Table and layer are
learnt together by stochastic gradient descent over a bounded sample of labelled documents. Scoring is
linear up to the softmax, so it needs one number for each hash instead of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.language import held_out, least_hashed

#: Rows of the embedding table (as bits of a hash), width of an embedding, lengths of byte runs.
BITS, WIDTH, RUNS = 16, 16, (3, 4)
#: Most labelled documents read for each label, passes over them, first learning rate.
SAMPLE, EPOCHS, RATE = 1000, 3, 2.0
#: Bytes of a text hashed at once.
CHUNK = 1 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Multipliers of the bytes of a word; they repeat every 64 bytes.
POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))


def _rows(values: np.ndarray, kind: int) -> np.ndarray:
    """Embedding rows for 64-bit values of one kind of feature."""
    return (((values ^ np.uint64(kind << 56)) * SPREAD) >> np.uint64(64 - BITS)).astype(np.int32)


def features(text: str | None, chunk: int = CHUNK) -> Iterator[np.ndarray]:
    """The embedding rows of a text's words, pairs of neighbouring words and byte runs, with repeats, in pieces.

    Words are runs without ASCII white space; a word that repeats at once has the same row whatever the
    word. The pieces together don't depend on `chunk`, unless a word is longer: it then counts as several.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    at, last = 0, np.empty(0, np.uint64)
    while at < len(raw):
        to = min(at + chunk, len(raw))
        if to < len(raw):
            to = max(raw.rfind(b" ", at, to), raw.rfind(b"\n", at, to)) + 1 or to
        lead = min(at, max(RUNS) - 1)
        code = np.frombuffer(raw, np.uint8, to - at + lead, at - lead).astype(np.uint64)
        own = code[lead:]
        space = (own == 32) | ((own >= 9) & (own <= 13))
        edges = np.flatnonzero(np.diff(np.r_[True, space, True]))
        lengths = edges[1::2] - edges[::2]
        found = []
        if len(lengths):
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            word = np.add.reduceat((own[~space] + np.uint64(1)) * POWERS[place & 63], first)
            joined = np.r_[last, word]
            found += [_rows(word, 1), _rows(joined[1:] ^ joined[:-1], 2)]
            last = word[-1:]
        run = code
        for n in range(2, max(RUNS) + 1):
            run = (run[:-1] << np.uint64(8)) | code[n - 1:]
            if n in RUNS:
                found.append(_rows(run[max(lead - n + 1, 0):], n))
        yield np.concatenate(found)
        at = to


def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct embedding rows of a text, and the share of its features that each has."""
    times = np.zeros(1 << BITS, np.int64)
    for piece in features(text):
        times += np.bincount(piece, minlength=1 << BITS)
    rows = np.flatnonzero(times)
    return rows.astype(np.int32), (times[rows] / max(times.sum(), 1)).astype(np.float32)


def fit(samples: Sequence[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> tuple[np.ndarray, float]:
    """Learn from (rows, shares, label) of documents with label 0 or 1.

    Returns what each embedding row adds to the log-odds of label 1, and where these start.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH)).astype(np.float32)
    layer, start = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    left = steps = EPOCHS * len(samples)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            rows, shares, label = samples[i]
            rate, left = np.float32(RATE * left / steps), left - 1
            vectors = table[rows]
            mean = shares @ vectors
            z = mean @ layer + start
            wrong = np.exp(z - z.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            # A document of many rows moves each of them little; the root makes up for part of that.
            table[rows] = vectors - np.outer(shares * rate * np.float32(len(rows) ** 0.5), layer @ wrong)
            layer -= rate * np.outer(mean, wrong)
            start -= rate / 10 * wrong
    return table @ (layer[:, 1] - layer[:, 0]), float(start[1] - start[0])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """`fit` for `docs` (doc_id, text) with their `labels` (doc_id, label); other labels than 0 and 1 are left out.

    Reads whole texts of at most `sample` documents a label, those with the least hashes of their id.
    They are hashed where they lie; what reaches the driver is bounded by `sample` and the table's rows.
    """
    marked = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)").distinct()
    picked = least_hashed(docs.select("doc_id").join(marked, "doc_id"), sample, "label").distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [counted(text) for text in frame["text"]]
            yield frame[["doc_id", "label"]].assign(rows=[r.tobytes() for r, _ in found], shares=[s.tobytes() for _, s in found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    read = texts.mapInPandas(count, f"doc_id {kind}, label int, rows binary, shares binary").orderBy("doc_id", "label").collect()
    return fit([(np.frombuffer(r["rows"], np.int32), np.frombuffer(r["shares"], np.float32), r["label"]) for r in read])


def score_of(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The chance of label 1 for `text`, from the text alone; null and empty texts have that of no evidence."""
    weights, start = model

    def chance(text: str | None) -> float:
        total, n = 0.0, 0
        for piece in features(text):
            total, n = total + float(weights[piece].sum(dtype=np.float64)), n + len(piece)
        return float(1 / (1 + np.exp(-np.clip(start + total / max(n, 1), -500, 500))))

    @F.pandas_udf("double")
    def chances(text: pd.Series) -> pd.Series:
        return pd.Series([chance(t) for t in text], dtype="float64")

    return chances(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted of `docs` (doc_id, text), learnt from `labels` (doc_id, quality).

    A fifth of the documents, by a hash of their id, is held out from learning. `predicted` is 1 where the
    score, the chance of quality 1, reaches `threshold`. Repeated rows get the same score; without labels
    every score is 0.5. An empty table gives an empty result.
    """
    dealt = held_out(docs.select("doc_id", "text"))
    model = learn(dealt.where("not held_out"), labels.select("doc_id", F.col("quality").alias("label")))
    return dealt.select("doc_id", "held_out", score_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
