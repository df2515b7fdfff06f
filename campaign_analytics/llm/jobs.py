"""Corpus jobs: each applies one operator to the whole tables of a data folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.llm.language_model import score_texts
from campaign_analytics.llm.licenses import scan_licenses
from campaign_analytics.llm.line_dedup import drop_shared_lines
from campaign_analytics.llm.mixing import mix_sources
from campaign_analytics.llm.near_duplicates import near_duplicate_groups
from campaign_analytics.llm.nearest_neighbours import nearest
from campaign_analytics.llm.packing import pack_documents
from campaign_analytics.llm.quality_rules import score_quality
from campaign_analytics.llm.repeated_spans import drop_repeated_spans
from campaign_analytics.llm.sketched_duplicates import sketched_duplicate_groups
from campaign_analytics.llm.toxicity import score_toxicity, train


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir``, for jobs that run functions of this package in Python workers."""
    # Workers on this machine find the package where the driver did, also when that is not the working folder.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sha256_of(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of every document; labelled good documents are the trusted text."""
    trusted = table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return score_quality(table(spark, data_dir, "documents"), trusted)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines dropped because ten documents or more share them, and what is left as a digest."""
    return drop_shared_lines(table(spark, data_dir, "documents"), min_docs=10, min_chars=1) \
        .select("doc_id", "n_lines", "n_dropped", sha256_of("text").alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, as comma-joined labels."""
    return scan_licenses(table(spark, data_dir, "documents")) \
        .withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the weighted mix of all sources."""
    return mix_sources(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), capacity=2048)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def near_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that one of each group of near duplicates is left."""
    return sketched_duplicate_groups(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the documents, by checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, data_dir, "documents")
    model = train(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_sentence")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth, by checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = table(spark, data_dir, "documents")
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector, searched among all."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words removed because 13 or more in a row stand in an earlier document, and a digest of the rest."""
    return drop_repeated_spans(table(spark, data_dir, "documents"), k=13) \
        .select("doc_id", "n_words", "n_removed", sha256_of("text").alias("kept_sha256"))
