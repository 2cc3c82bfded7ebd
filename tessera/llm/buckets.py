"""Comparison of rows that share a bucket, in tasks of bounded size.

Similarity joins put rows into buckets and compare the rows of each. A bucket may hold a large
part of the table; it is then dealt into blocks, each two blocks of it meet in a group of their
own, and groups spread over the tasks. A comparison returns aggregates and a spanning forest of
its links instead of the pairs, so the output grows with the rows and not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_buckets(rows: DataFrame, compare: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, ...] | None],
                 schema: str, block_rows: int = 2048) -> DataFrame:
    """Apply `compare` to the rows of each `bucket`, and return what it yields as one table.

    `rows` has the columns bucket (long) and id (long) besides those that `compare` reads. It is
    called with the columns of at least two rows, as arrays, and returns those of `schema`. Where
    `across` holds, the rows are of two different values of `block` and only pairs across them
    are new, since each block also meets itself.
    `rows` is read twice and must give the same rows each time.
    """
    large = (rows.groupBy("bucket").agg(F.count("*").alias("_n")).where(F.col("_n") > block_rows)
             .select("bucket", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    dealt = (rows.join(large, "bucket", "left")
             .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("across", F.col("block") != F.col("_other"))
             .withColumn("group", F.when(F.col("_blocks") == 1, F.col("bucket")).otherwise(
                 F.xxhash64("bucket", F.least("block", "_other"), F.greatest("block", "_other"))))
             .drop("_blocks", "_other"))
    names = [part.split()[0] for part in schema.split(",")]

    def groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = rest["group"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from compared(rest.iloc[:whole])
            rest = rest.iloc[whole:]
        if rest is not None:
            yield from compared(rest)

    def compared(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        columns = {c: part[c].to_numpy() for c in part.columns}
        group, bucket = columns["group"], columns["bucket"]
        new = np.flatnonzero((group[1:] != group[:-1]) | (bucket[1:] != bucket[:-1])) + 1
        bounds = np.r_[0, new, len(group)]
        found = []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            a, b = bounds[i], bounds[i + 1]
            found.append(compare({c: v[a:b] for c, v in columns.items()}))
        found = [x for x in found if x is not None]
        if found:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    return dealt.repartition("group").sortWithinPartitions("group", "bucket").mapInPandas(groups, schema)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 linked by the pairs (a, b): the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        np.minimum.at(new, root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new
