"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) and gets what the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkey.llm import contamination, language, lines, packing, simhash
from nestkey.llm.queries import tokenizer
from nestkey.session import scratch_dir
from nestkey.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a learnt language; ``lang`` becomes the language found."""
    return language.keep_known_languages(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many share; ``n_chars`` follows the text."""
    cleaned = lines.drop_repeated_lines(docs)
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", chars.cast("long")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; rows without doc_id stay."""
    groups = simhash.simhash_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
