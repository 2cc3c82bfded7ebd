"""Rendezvous hashing of record keys over weighted shards.

Every shard draws a number from the hash of (key, shard) and the best draw wins, so a shard's
share is proportional to its weight, and adding or removing a shard moves only the rows that
the shard wins or held. Nothing but the key and the list of shards decides.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import numbered, text_or_empty


def rendezvous_shard(key: Column, shards: Mapping[int, float]) -> Column:
    """The shard of `key`: the one with the least exponential draw at the rate of its weight.

    Keys count by their text, so 7 and '7' meet; a null key counts as one more key. Shards of
    weight 0 get nothing; an empty list or a negative weight is an error.
    """
    if not shards or min(shards.values()) < 0 or max(shards.values()) <= 0:
        raise ValueError("shards need weights of at least 0, one of them above 0")
    listed = F.array(*(F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(shards.items()) if w > 0))
    name = F.coalesce(key.cast("string"), F.lit("\0"))

    def draw(s: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(name, s["shard"]), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(uniform) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(listed, draw))["shard"]


def shard_rows(rows: DataFrame, key: str, shards: Mapping[int, float]) -> DataFrame:
    """`rows` plus `shard` and `slot`, the row's gapless place in its shard from 0.

    Rows with equal keys share a shard and take neighbouring slots in any order.
    """
    placed = rows.withColumn("shard", rendezvous_shard(F.col(key), shards))
    return numbered(placed, ["shard"], [key], "slot")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in one of `shards` equal shards.

    `size` is the UTF-8 length of the text plus 16 bytes for the record; a null text has no
    bytes. `grown_shard` is where the document would lie with one more shard.
    """
    even = dict.fromkeys(range(shards), 1.0)
    text = text_or_empty(F.col("text"))
    # Texts are measured before the rows are numbered, so none of them is shuffled.
    measured = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(measured, "doc_id", even).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), even | {shards: 1.0}).alias("grown_shard"))
