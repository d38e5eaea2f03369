"""Turn raw documents into training tokens.

Documents in no known language go, then exact copies, then near copies; what is left is mixed to the sources' target
weights and encoded. Each stage is written as a table before the next one reads it, so a lost executor costs no more
than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import bpe, dedup, language, minhash, mixing
from cardwatch.llm.text import read_documents
from cardwatch.session import new_run_dir


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known."""
    return language.drop_unidentified(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return dedup.drop_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    From here on documents are told apart by doc_id alone, so different texts under one doc_id are an error.
    """
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        raise ValueError("a doc_id has several different texts")
    return minhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of each document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", keep_first_copies),
    ("near deduplication", keep_distinct),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns doc_id, n_tokens and tokens."""
    run_folder, docs = new_run_dir(spark, "corpus"), read_documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{run_folder}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
