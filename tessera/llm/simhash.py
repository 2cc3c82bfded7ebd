"""Near-duplicate documents by 64-bit SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into one segment more than the distance allowed, in a ring. Of two
fingerprints within that distance, some run of segments keeps every prefix of the run within its
proportional share of the distance: the first segment is then equal and the first two differ in
one bit at most. Fingerprints therefore meet under a key made of two neighbouring segments, the
longer runs are checked next, and only what is left takes the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.buckets import forest, link_buckets
from tessera.llm.common import components, settle

SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 50_000
#: Into how many parts the fingerprints of one component are dealt.
CELLS = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text.

    A-Z are lower-cased, words are runs without ASCII white space, and every shingle counts as
    often as it occurs. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    ones, count = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, count, CHUNK):
        to = min(at + CHUNK, count)
        hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in
                              zip(starts[at:to], ends[at + size - 1:to + size - 1])), np.uint64, to - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint long) of `docs` (doc_id, text)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "fingerprint": [fingerprint(t, shingle) for t in frame["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the distance + 1 segments of a fingerprint."""
    cuts = [round(i * 64 / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def linked_fingerprints(prints: DataFrame, distance: int, block_rows: int = 2048) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in `prints` (id) that join everything within `distance`.

    They are a spanning forest of each bucket's links: all that reach each other by steps of at
    most `distance` bits do so over these pairs as well.
    """
    ring = segments(distance)

    def part(i: int) -> Column:
        start, width = ring[i % len(ring)]
        return F.shiftrightunsigned("id", start).bitwiseAND((1 << width) - 1 if width < 64 else -1)

    def key(i: int, second: Column) -> Column:
        return F.xxhash64(F.lit(i), part(i), second)

    def entries(i: int) -> Column:
        after = part(i + 1)
        own = F.array(F.struct(key(i, after).alias("bucket"), F.lit(i).alias("run"), F.lit(False).alias("probe")))
        if not distance:
            return own
        # Of two segments that differ in a bit, the one without it looks for the other.
        bits = F.array(*(F.lit(1 << b).cast("long") for b in range(ring[(i + 1) % len(ring)][1])))
        return F.concat(own, F.transform(F.filter(bits, lambda b: after.bitwiseAND(b) == 0), lambda b: F.struct(
            key(i, after.bitwiseOR(b)).alias("bucket"), F.lit(i).alias("run"), F.lit(True).alias("probe"))))

    rows = prints.select("id", F.inline(F.concat(*map(entries, range(len(ring))))))
    limits = [[(sum(((1 << w) - 1) << s for s, w in (ring * 2)[i:i + n]), n * distance // len(ring))
               for n in range(3, len(ring))] for i in range(len(ring))]

    def compare(group: dict[str, np.ndarray]) -> tuple[np.ndarray, ...] | None:
        ids, probe, block = group["id"], group["probe"], group["block"]
        value, order, found = ids.view(np.uint64), np.arange(len(ids)), []
        for i in np.flatnonzero(~probe):
            met = probe | (order > i)
            j = np.flatnonzero(met & (block != block[i]) if group["across"][0] else met)
            differ = value[i] ^ value[j]
            for mask, budget in limits[group["run"][0]]:
                near = np.bitwise_count(differ & np.uint64(mask)) <= budget
                j, differ = j[near], differ[near]
            j = j[np.bitwise_count(differ) <= distance]
            found.append((np.full(len(j), i), j))
        if not sum(len(j) for _, j in found):
            return None
        root = forest(len(ids), *(np.concatenate(side) for side in zip(*found)))
        some = root != order
        return ids[some], ids[root[some]]

    return link_buckets(rows, compare, "a long, b long", block_rows)


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every document.

    Documents link where their fingerprints differ in at most `distance` bits; component_id is the
    smallest doc_id reachable. Null and empty texts have fingerprint 0 and link like any other.
    Documents of one fingerprint are compared once. Repeated rows give repeated rows.
    """
    prints = settle(fingerprints(docs, shingle), "fingerprints")
    kinds = prints.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("least"))
    member = components(linked_fingerprints(kinds.select("id"), distance))
    linked = kinds.join(member, "id")
    # A component may hold a large part of all fingerprints, so these are dealt into cells before they learn its name.
    cells = F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1)))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id")).withColumn("cell", cells)
    named = (linked.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(CELLS)).cast("int")).join(least, ["component", "cell"]).select("id", "component_id")
             .union(kinds.join(member, "id", "left_anti").select("id", "least"))).withColumnRenamed("id", "fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """`near_copies` of four-word shingles within four bits, the fingerprint as 16 hex digits."""
    return near_copies(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
