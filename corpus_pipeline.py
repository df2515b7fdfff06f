"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, with the columns of
``documents``, and its result is written and read again before the next. ``run``
applies them all to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.llm.jobs import table
from campaign_analytics.llm.line_dedup import drop_shared_lines
from campaign_analytics.llm.mixing import mix_sources
from campaign_analytics.llm.near_duplicates import near_duplicate_groups
from campaign_analytics.llm.packing import pack_documents
from campaign_analytics.llm.quality_rules import score_quality
from campaign_analytics.llm.staging import staged
from campaign_analytics.operators.broadcast import broadcast_small


def without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids given; rows without an id stay."""
    return docs.join(broadcast_small(staged(ids.select("doc_id"), name)), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; labelled good documents are the trusted text."""
    trusted = table(spark, sf_dir, "labels").where(F.col("quality") == 1)
    return without(docs, score_quality(docs, trusted).where(~F.col("kept")), "rejected")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = drop_shared_lines(docs, carry=others)
    if "n_chars" in others:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")), "near_duplicates")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, to the nearest whole time."""
    times = mix_sources(docs).where(F.col("size") > 0).groupBy("doc_id") \
        .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("times")).where(F.col("times") > 0)
    taken = times.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc_id")
    taken = broadcast_small(staged(taken.withColumnRenamed("doc_id", "taken_id"), "mix_taken"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
