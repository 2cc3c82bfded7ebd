"""From raw documents to packed training sequences.

Each stage reads the documents that its predecessor kept and writes its own as Parquet, so a run
that breaks off loses one stage at most, and no stage depends on the plan of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language, mixing, packing, simhash
from tessera.llm.common import settle
from tessera.llm.queries import documents
from tessera.llm.token_counts import tokenizer_file


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row as `row_id`, written so that the numbers stay.

    Stages that choose among documents go by it: ids may be null or repeated, and no text is lost by that.
    """
    return settle(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts, and texts without letters.

    Where no document has a language to learn from, all with letters stay.
    """
    profiles = language.learn_profiles(language.held_out(docs.select("doc_id", "text", "lang")).where("not held_out"))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), profiles)["lang_pred"] != "und")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the longest. Null texts count as empty."""
    rows = numbered(docs)
    kept = exact_dedup.exact_copies(rows.select(F.col("row_id").alias("doc_id"), "text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Texts without words are near copies of each other."""
    rows = numbered(docs)
    kept = simhash.near_copies(rows.select(F.col("row_id").alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target of words."""
    mixed = mixing.with_copies(docs, mixing.mixing_plan(docs))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns what the last one wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
