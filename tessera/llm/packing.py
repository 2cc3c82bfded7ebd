"""Packing of tokenised documents into sequences of a fixed length.

Only lengths decide which pieces share a sequence, and there are no more of them than tokens in a
sequence. The plan is therefore made on the number of pieces of each length, whatever the size of
the corpus: a sequence takes the longest piece left, then one, two or three pieces that fill its
gap exactly; where no such combination is left, the longest piece that fits and so on. The same
combination is used as often as its pieces last. Pieces then find their place by length and number.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import numbered, settle

#: Entries of a worker's table of known words.
KNOWN = 1_000_000


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, with the ids of frequent words kept.

    For tokenizers that never join what stands before a space to what follows, as byte-level ones
    whose words take one leading space: between two characters that are no white space, a single
    space starts a new word, so its ids do not depend on the rest of the text.
    """

    INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        split = []
        for text in texts:
            words = text.split(" ")
            if "" in words or any(map(str.isspace, (w[0] + w[-1] for w in words if not w[0].isalnum() or not w[-1].isalnum()))):
                words = self.INNER_SPACE.split(text)
            split.append(words)
        if len(self.known) > KNOWN:
            self.known.clear()
        new = {w for words in split for w in words[1:]}.difference(self.known)
        odd = [w for w in new if " " in w or w[-1].isspace()]
        self.known.update(zip(odd, self._encode([" " + w for w in odd])))
        self._learn([*new.difference(odd)])
        first = self._encode([words[0] for words in split])
        return [f + b"".join(map(self.known.__getitem__, words[1:])) for f, words in zip(first, split)]

    def _learn(self, words: list[str]) -> None:
        """Encode words in one text; each of them begins where a token starts with the space."""
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            cuts, line = (4 * np.flatnonzero(self.spaced[ids])).tolist() + [4 * len(ids)], ids.tobytes()
            self.known.update((w, line[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end: int) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of `docs` (doc_id, text).

    Every document's ids are followed by the id `end`. What exceeds `length` is cut into pieces of
    that length, of which the first may be shorter. A null text counts as empty.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last = word_encoder(tokenizer_path), np.array([end], "<u4").tobytes()
        for frame in frames:
            out = []
            for at in range(0, len(frame), 200):
                part = frame.iloc[at:at + 200]
                for doc, ids in zip(part["doc_id"], encoder.ids(part["text"].fillna("").tolist())):
                    ids += last
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % length + 1, total, length)]
                    out += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                            for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths that add up to `gap`, under the numbers `free` of each length."""
    if free[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        longer = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        fits = (free[longer] > 0) & (free[total - longer] > (2 * longer == total))
        return [int(longer[i := int(fits.argmax())]), int(total - longer[i])] if fits.any() else None

    if found := pair(gap, gap):
        return found
    for a in np.flatnonzero(free[:gap - 1])[::-1]:
        if 3 * a < gap:
            break
        free[a] -= 1
        rest = pair(int(gap - a), int(a))
        free[a] += 1
        if rest:
            return [int(a), *rest]
    return None


def packing_plan(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts` pieces of each length: (length, first, last, each, sequence, offset).

    Pieces of a length are numbered from 0. Those from `first` to `last` go, `each` at a time, into
    the sequences from `sequence` on, side by side from `offset`.
    """
    free, used, sequence, places = np.zeros(length + 1, np.int64), Counter(), 0, []
    for size, n in counts.items():
        free[size] = n
    while free.any():
        taken, gap = Counter(), length
        while gap and (fit := np.flatnonzero(free[:gap + 1])).size:
            more = (exact_fill(free, gap) if gap < length else None) or [int(fit[-1])]
            taken.update(more)
            gap -= sum(more)
            free[more] -= np.array([more.count(x) for x in more])
        for size, n in taken.items():
            free[size] += n
        times, offset = min(int(free[size]) // n for size, n in taken.items()), 0
        for size, n in taken.items():
            places.append((size, used[size], used[size] + n * times - 1, n, sequence, offset))
            used[size] += n * times
            free[size] -= n * times
            offset += n * size
        sequence += times
    return places


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end: int = 0) -> DataFrame:
    """`token_pieces` of `docs` plus the sequence_id and offset where each piece lies.

    Sequences hold at most `length` tokens, without gaps from offset 0. Repeated rows are packed
    as often as they occur. An empty table gives an empty result.
    """
    pieces = settle(token_pieces(docs, tokenizer_path, length, end), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    places = docs.sparkSession.createDataFrame(
        packing_plan(counts, length), "length long, first long, last long, each long, sequence long, place long")
    number = F.col("n") - F.col("first")
    return (numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "n")
            .join(F.broadcast(places), "length").where(F.col("n").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + number % F.col("each") * F.col("length")).alias("offset")))
