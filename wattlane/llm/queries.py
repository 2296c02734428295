"""Jobs over the tables ``documents`` and ``embeddings``, each taking (spark, source_dir) and reporting on every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm import (
    benchmark_passages,
    language_id,
    language_model,
    license_scan,
    mixing,
    near_vectors,
    piece_transducer,
    quality,
    ranked_search,
    secret_scan,
    simhash,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """The document's fold for held-out tests, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    documents = _table(spark, source_dir, "documents")
    model = language_model.fit_language_model(documents.where(_fold(7) != 2))
    scores = language_model.score_texts(documents, model)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and tokens in all documents."""
    return secret_scan.scan_secrets(_table(spark, source_dir, "documents"))


def vector_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label, as links and components."""
    found = near_vectors.near_vectors(_table(spark, source_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as SentencePiece numbers, decoded again as a check."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return piece_transducer.encode_texts(documents, piece_transducer.read_model()).drop("text")


def near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.judge_documents(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix that brings its source to the target weight."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    documents = _table(spark, source_dir, "documents")
    model = language_id.fit_languages(documents.where(_fold(4) != 2))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def search_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return ranked_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def contaminated(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and which items these are from."""
    found = benchmark_passages.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
