"""One function per corpus job, taking (spark, tables_dir) with documents, labels, embeddings and benchmark as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import (
    decontamination,
    licenses,
    manifest,
    mixing,
    pii,
    simhash,
    spelling,
    substring_dedup,
    suffix_dedup,
    tokens,
    topk,
    toxicity,
    vector_dedup,
)
from starforge.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier document has."""
    return substring_dedup.kept_text_digests(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the place."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 3, 1, 2 in turn."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.nearest_by_product(read_table(spark, tables_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur anywhere else."""
    return suffix_dedup.kept_bytes_digests(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.report_personal_data(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.token_counts(read_table(spark, tables_dir, "documents"), file)


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commoner spelling one letter away, and where such steps end, for every repeated word."""
    return spelling.misspelled_words(read_table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest, roots and proof of every document, and whether it still is what the root was made from."""
    return manifest.tamper_check(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors of one label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
