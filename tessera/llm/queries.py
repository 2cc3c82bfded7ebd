"""The corpus operators with production parameters, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (embeddings, exact_dedup, language, licenses, mixing, packing, personal_data, quality,
                         sharding, simhash, token_counts)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 40, its slot there, and its shard out of 41."""
    return sharding.shard_documents(documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.personal_data_report(documents(spark, root))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates, and the one that stays of its group."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens under the 32,000-piece SentencePiece model."""
    return token_counts.count_tokens(documents(spark, root), token_counts.tokenizer_file("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_documents(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays of each group with equal texts."""
    return exact_dedup.exact_copies(documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_copy_groups(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(documents(spark, root), token_counts.tokenizer_file("byte_bpe_50k.json"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence and rights notices in every document."""
    return licenses.licence_report(documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    return language.identify_languages(documents(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them."""
    return quality.score_quality(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
