"""Prepare a document table for training: filter, remove near copies and secrets, mix the sources, encode.

Each stage takes (spark, documents, source_dir) and returns a DataFrame; its result is written as Parquet and read again
as the documents of the next stage. All but the last return the columns of the documents. An empty table gives an empty
result at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattlane.llm import mixing, piece_transducer, quality, secret_scan, simhash
from wattlane.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; those without text or with fewer than 20 words go."""
    return quality.keep_good(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` stay or go together; rows without one stay.
    """
    return simhash.drop_near_duplicates(documents)


def remove_secrets(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a placeholder; a null text stays null."""
    return secret_scan.remove_secrets(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times; a null source is a source of its own."""
    return mixing.take_mix(documents)


def encode(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the SentencePiece numbers of their texts; null for a null text."""
    return piece_transducer.encode_texts(documents, piece_transducer.read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; results lie in a new folder below the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
