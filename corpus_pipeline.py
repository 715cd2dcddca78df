"""Prepare a document corpus for training: five stages, each over all that the stage before it kept.

    run(spark, folder) -> pieces of the kept documents, packed into training sequences

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as
the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookmart.llm.credentials import find_credentials
from bookmart.llm.decontamination import benchmark_overlaps
from bookmart.llm.fertility import fertility_rules
from bookmart.llm.near_duplicates import near_duplicates
from bookmart.llm.packing import pack_documents
from bookmart.llm.queries import ship_package
from bookmart.session import new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition and tokenizer-fertility rules."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return fertility_rules(docs, vocabulary, keep=docs.columns).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates; texts without a word stay."""
    ship_package(spark)
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark text."""
    ship_package(spark)
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    ship_package(spark)
    return find_credentials(docs, redact=True).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1024 tokens."""
    ship_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        written = new_workspace(spark, "corpus")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
