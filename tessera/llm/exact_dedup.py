"""Exact duplicates through an extendible-hash index on shared files.

The index has one entry for each distinct text, keyed by a 64-bit hash of the text without white
space. Its directory is addressed by the leading bits of the hash: it doubles until no bucket
holds more than `capacity` hashes, and buckets that were not full keep fewer bits. The directory
sends every text to the task that owns the bucket's range of hashes. There, texts with one hash
are chained and told apart by comparing their bytes. Everything here is made of DataFrame functions.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, settle, text_or_empty
from tessera.session import scratch_path


#: Distinct hashes that a bucket holds at most.
CAPACITY = 20_000
#: Size of the bitmap that tells which hashes may occur more than once.
FILTER_BITS = 1 << 27
#: Into how many parts the copies of one text are dealt before they meet.
CELLS = 32


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(text_or_empty(text), SPACES + "+", "")


def leading_bits(key: Column, bits: Column | int) -> Column:
    """The number made of the first `bits` bits of a 64-bit hash."""
    shift = F.lit(64) - (F.lit(bits) if isinstance(bits, int) else bits)
    return F.when(shift >= 64, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, shift.cast("int")))


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory for the distinct hashes `keys` (key): (slot, bucket, depth), and its bits.

    A slot is the number made of the first bits of a hash. Its bucket has the fewest bits, `depth`,
    with which it holds at most `capacity` keys. The directory has at most 32 slots for each full
    bucket, whatever the table's size. Only the last eight levels are looked at: above them a bucket
    would hold 16 times its capacity on average.
    """
    bits = max(1, math.ceil(math.log2(max(1, keys.count() / capacity))) + 4)
    slots = keys.groupBy(leading_bits(F.col("key"), bits).alias("slot")).agg(F.count("*").alias("n"))
    depth = F.lit(bits)
    for d in reversed(range(max(0, bits - 8), bits)):
        held = F.sum("n").over(Window.partitionBy(F.shiftright("slot", bits - d)))
        slots = slots.withColumn(f"_held{d}", held)
        depth = F.when(F.col(f"_held{d}") <= capacity, F.lit(d)).otherwise(depth)
    bucket = F.concat_ws("-", F.col("depth"), F.call_function("shiftright", F.col("slot"), F.lit(bits) - F.col("depth")))
    return slots.withColumn("depth", depth).select("slot", bucket.alias("bucket"), "depth"), bits


def repeated_hashes(counted: DataFrame) -> DataFrame:
    """(part, bits): a bitmap of FILTER_BITS bits with one set for each of the hashes (key, n) that occurs more than once."""
    at = filter_place(F.col("key"))
    return (counted.where("n > 1").groupBy(F.bitmap_bucket_number(at).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))


def filter_place(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BITS)) + 1


def may_repeat(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """`rows` (key, ...) with `met`: true for every hash that occurs more than once, and for few others."""
    at = F.bitmap_bit_position(filter_place(F.col("key")))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    set_ = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(1) == 1
    # The bitmap has FILTER_BITS / 8 bytes at most, 16 MB, however many rows there are.
    return (rows.withColumn("part", F.bitmap_bucket_number(filter_place(F.col("key")))).join(F.broadcast(bitmap), "part", "left")
            .withColumn("met", F.coalesce(set_, F.lit(False))).drop("part", "bits"))


def write_index(docs: DataFrame, rows: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Write the index of `docs` to `path` and return it: bucket, key, digest, keep_id, group_size.

    `rows` are the documents' (doc_id, n_chars, key, digest). A hash that occurs once needs no
    comparison, so only texts whose hash may occur again are read once more and sent to their owner.
    """
    # Lengths fill the high digits and ids the low ones, so that one number orders rows.
    order = F.col("n_chars").cast("decimal(10,0)") * F.lit(Decimal(1 << 64)) - F.col("doc_id")
    counted = settle(rows.groupBy("key").agg(F.count("*").alias("n")), "hashes")
    slots, bits = directory(counted.select("key"), capacity)
    slots, bitmap = settle(slots, "directory"), settle(repeated_hashes(counted), "repeated")

    def owned(entries: DataFrame) -> DataFrame:
        """`entries` (key, ...) in the task that owns their bucket."""
        return entries.withColumn("slot", leading_bits(F.col("key"), bits)).join(slots, "slot").drop("slot", "depth").repartition("bucket")

    single = (may_repeat(rows, bitmap).where("not met")
              .select("key", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    texts = docs.select("doc_id", F.length(text_or_empty(F.col("text"))).alias("n_chars"), without_spaces(F.col("text")).alias("bytes"))
    # Tasks put equal texts together before they send them: a text that fills a third of the table
    # reaches its owner CELLS times at most.
    sent = (may_repeat(texts.withColumn("key", F.xxhash64("bytes")), bitmap).where("met")
            .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell"), "key", "bytes")
            .agg(F.max(order).alias("first"), F.max_by("doc_id", order).alias("keep_id"), F.count("*").alias("group_size")))
    chained = (owned(sent).groupBy("bucket", "key", "bytes").agg(F.max_by("keep_id", "first").alias("keep_id"), F.sum("group_size").alias("group_size"))
               .select("bucket", "key", F.sha2("bytes", 256).alias("digest"), "keep_id", "group_size"))
    owned(single).select(*chained.columns).union(chained).sortWithinPartitions("key").write.parquet(path)
    return open_index(docs.sparkSession, path, docs.schema["doc_id"].dataType.simpleString())


def open_index(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    return spark.read.schema(f"bucket string, key bigint, digest string, keep_id {id_type}, group_size bigint").parquet(path)


def exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """For `docs` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are so without ASCII white space; a null text counts as empty. Of
    equal texts the longest original stays, then the smallest doc_id. text_sha256 is the hash of
    the text without white space. Of repeated rows with one doc_id, all count and all are kept or
    dropped together. An empty table gives an empty result.
    """
    text = without_spaces(F.col("text"))
    rows = settle(docs.select("doc_id", F.length(text_or_empty(F.col("text"))).alias("n_chars"), text.alias("t"))
                  .select("doc_id", "n_chars", F.xxhash64("t").alias("key"), F.sha2("t", 256).alias("digest")), "rows")
    index = write_index(docs.select("doc_id", "text"), rows, scratch_path(docs.sparkSession, "exact-index"), capacity)
    return (rows.join(index.drop("bucket"), ["key", "digest"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
