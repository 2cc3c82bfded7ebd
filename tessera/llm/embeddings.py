"""Near-duplicate vectors by cross-polytope hashing.

A fast pseudo-random rotation (three rounds of random signs and a Hadamard transform) takes each
vector to new axes; its hash is the signed axis it lies closest to. Each table joins a few such
hashes, and every vector also enters the buckets of its second-best axes (multiprobe). Vectors
that share a bucket are compared exactly, so no link below the threshold is reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buckets import forest, link_buckets
from tessera.llm.common import components, settle

PROBES = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def nearest_axes(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The PROBES signed axes closest to each row after the rotation given by `signs` (3, width)."""
    for s in signs:
        x = hadamard(x * s)
    axis = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :PROBES]
    return axis * 2 + (np.take_along_axis(x, axis, 1) > 0)


def hash_plan(rows: int, width: int, threshold: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """Hashes per table and number of tables.

    Enough hashes that an average bucket holds about `bucket_rows` of `rows`, and enough tables
    that a pair exactly at the threshold shares a bucket with probability `recall`. How often one
    hash of such a pair agrees is measured on 4,000 random pairs.
    """
    hashes = max(1, math.ceil(math.log(max(rows / bucket_rows, 1)) / math.log(2 * width)))
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 4000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = threshold * a + math.sqrt(max(0.0, 1 - threshold ** 2)) * b
    signs = rng.choice([-1.0, 1.0], size=(3, width))
    x, y = nearest_axes(a, signs), nearest_axes(near, signs)
    agree = (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean() ** hashes
    return hashes, max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-12, 1 - min(agree, 1 - 1e-9)))))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999,
                 bucket_rows: int = 2048, seed: int = 11) -> DataFrame:
    """For `vectors` (vec_id, embedding): vec_id, n_links, component_id.

    n_links counts the other vectors whose cosine, in double precision, reaches `threshold`;
    component_id is the smallest vec_id reachable by links. Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, and neither do vectors of different
    lengths. Equal vectors are compared once and count with their number. Repeated ids give
    repeated rows. An empty table gives an empty result.
    """
    x = F.col("embedding")
    sound = F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
                       & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, x.cast("array<double>")).alias("embedding"))
    kinds = settle(rows.where("embedding is not null").groupBy("embedding")
                   .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = [(r[0], r[1]) for r in kinds.groupBy(F.size("embedding")).count().orderBy(F.size("embedding")).collect()]
    links = None
    for size, count in sizes:
        found = _linked(kinds.where(F.size("embedding") == size), size, count, threshold, recall, bucket_rows, seed)
        links = found if links is None else links.union(found)
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if links is None:
        return alone
    links = settle(links, "vector-links")
    degree = links.groupBy("id").agg(F.sum("n").alias("n"))
    member = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    told = (kinds.join(degree, "id", "left").join(member, "id", "left")
            .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
    return (rows.where("embedding is not null").join(told, "embedding").select("vec_id", "n_links", "component_id")
            .union(alone.where(rows["embedding"].isNull())))


def _linked(kinds: DataFrame, size: int, count: int, threshold: float, recall: float,
            bucket_rows: int, seed: int) -> DataFrame:
    """Rows (id, n, root): links of id found in one group of a bucket, and an id it links up with."""
    width = 1 << max(1, (size - 1).bit_length())
    hashes, tables = hash_plan(count, width, threshold, recall, bucket_rows)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, hashes, 3, width))
    choices = list(product(range(PROBES), repeat=hashes))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at:at + 2000]
                x = np.zeros((len(part), width))
                x[:, :size] = np.stack(part["embedding"].to_numpy())
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = np.zeros((len(part), tables, len(choices)), np.int64)
                for t in range(tables):
                    axes = [nearest_axes(x, s) for s in signs[t]]
                    for c, choice in enumerate(choices):
                        code = np.full(len(part), t, np.int64)
                        for h, p in enumerate(choice):
                            code = code * (2 * width) + axes[h][:, p]
                        codes[:, t, c] = code
                flat = codes.reshape(len(part), -1)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "copies": part["copies"].to_numpy(),
                                    "unit": list(x[:, :size]), "codes": list(flat)})

    def compare(group: dict[str, np.ndarray]) -> tuple[np.ndarray, ...] | None:
        x, ids, copies = np.stack(group["unit"]), group["id"], group["copies"]
        codes = np.stack(group["codes"]).reshape(len(x), tables, -1)
        degree, pairs = np.zeros(len(x), np.int64), []
        for at in range(0, len(x), 512):
            a, b = np.nonzero(x[at:at + 512] @ x.T >= threshold)
            a += at
            keep = (a < b) & (not group["across"][0] or group["block"][a] != group["block"][b])
            a, b = a[keep], b[keep]
            new = np.ones(len(a), bool)  # a pair counts in the first bucket that its rows share
            for part in range(0, len(a), 100_000):
                p, q = codes[a[part:part + 100_000]], codes[b[part:part + 100_000]]
                shared = np.where((p[:, :, :, None] == q[:, :, None, :]).any(axis=3), p, np.iinfo(np.int64).max)
                new[part:part + 100_000] = shared.min(axis=(1, 2)) == group["bucket"][0]
            a, b = a[new], b[new]
            np.add.at(degree, a, copies[b])
            np.add.at(degree, b, copies[a])
            pairs.append((a, b))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        if not len(a):
            return None
        root, some = forest(len(x), a, b), degree > 0
        return ids[some], degree[some], ids[root][some]

    buckets = settle(kinds.mapInPandas(hashed, "id long, copies long, unit array<double>, codes array<long>"),
                     "vector-codes").withColumn("bucket", F.explode("codes"))
    return link_buckets(buckets, compare, "id long, n long, root long", bucket_rows)


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """`near_vectors` plus `kept`: true for the one vector that stays of each component."""
    return near_vectors(embeddings, threshold).withColumn("kept", F.col("vec_id") == F.col("component_id"))
