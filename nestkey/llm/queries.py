"""The operators over the stored tables of a data folder: one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nestkey.llm import (clustering, contamination, credentials, embeddings, language, lines, packing,
                         passages, simhash, token_counts, url_filter)
from nestkey.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer("word_bpe_49k.json"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts.token_counts(read_table(spark, data_dir, "documents"),
                                     tokenizer("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.predict_languages(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.simhash_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.passage_digests(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_digests(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return contamination.find_leaks(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return credentials.credential_digests(read_table(spark, data_dir, "documents"))
