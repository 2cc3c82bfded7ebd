"""Token counts of whole texts, with huge documents encoded in overlapping windows.

A tokenizer's memory and time grow with the text it gets at once. Longer texts are therefore
encoded window by window, with offsets. In the overlap of two windows both encodings settle on
the same tokens; they are spliced behind a token that both have at the same place. Byte-pair
encodings may be joined there: whether two neighbouring tokens can stand together depends on
these two alone, and each pair next to the splice stands in one of the encodings. Where the
overlap holds no common token, the text is taken again with a wider one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a window, and of the overlap tried first.
WINDOW, OVERLAP = 32_768, 256

#: Gives the (begin, end, id) of a text's tokens, counted in UTF-8 bytes; tokens may span no text.
Encoder = Callable[[str], list[tuple[int, int, int]]]


@lru_cache(maxsize=2)
def sentence_model(path: str):
    """The SentencePiece model in the local file `path`, loaded once for each worker."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


def with_offsets(model) -> Encoder:
    def encode(text: str) -> list[tuple[int, int, int]]:
        return [(p.begin, p.end, p.id) for p in model.encode(text, return_type="proto").pieces]
    return encode


def spliced_count(encode: Encoder, text: str, window: int, overlap: int) -> int | None:
    """The number of tokens of `text` from windows that overlap; None where two do not align."""
    total, skipped, origin, before, step = 0, 0, 0, {}, window - overlap
    for start in range(0, len(text), step):
        tokens = encode(text[start:start + window])
        if start:
            places = ((i, before.get((a + origin, b + origin, t))) for i, (a, b, t) in enumerate(tokens) if a < b)
            meet = next((x for x in places if x[1] is not None), None)
            if meet is None:
                return None
            total += meet[1] + 1 - skipped
            skipped = meet[0] + 1
        if start + window >= len(text):
            return total + len(tokens) - skipped
        after = origin + len(text[start:start + step].encode("utf-8", "surrogatepass"))
        before = {(a + origin, b + origin, t): i for i, (a, b, t) in enumerate(tokens)
                  if i >= skipped and a < b and a + origin >= after}
        origin = after
    return total


def token_count(encode: Encoder, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """The number of tokens of `text`, as if it were encoded at once."""
    while len(text) > window:
        found = spliced_count(encode, text, window, overlap)
        if found is not None:
            return found
        overlap *= 2
        window = max(window, 4 * overlap)
    return len(encode(text))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of `docs` (doc_id, text).

    `model_path` is a SentencePiece model on every executor. No begin or end tokens are added. A
    null text counts as empty and has none.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentence_model(model_path)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            n = np.zeros(len(texts), np.int64)
            short = [i for i, t in enumerate(texts) if len(t) <= WINDOW]
            for at in range(0, len(short), 256):
                part = short[at:at + 256]
                n[part] = [len(x) for x in model.encode([texts[i] for i in part], num_threads=1)]
            for i in set(range(len(texts))).difference(short):
                n[i] = token_count(with_offsets(model), texts[i])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts], "n_tokens": n})

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
