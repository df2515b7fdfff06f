"""Removal of lines that many documents share: menus, notices and other boilerplate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_analytics.llm.staging import staged
from campaign_analytics.operators.skew import lookup_join

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the lines whose key is found in ``min_docs`` documents or more.

    Lines are exploded and hashed, documents are counted per hash, and a text is
    put together again from the positions that stay. Hashes and positions are
    written once, for the count and for the look-up, which spreads the places of a very
    common line over many tasks; the positions to drop then meet their text.

    Returns ``doc_id``, ``text``, ``n_lines`` (before), ``n_dropped`` and the
    columns named in ``carry``. A null or empty text is one empty line. Keys
    shorter than ``min_chars`` code points always stay. Rows that repeat a
    ``doc_id`` are one document when counting; rows without one are not counted
    and keep their lines. Other columns of ``docs`` are ignored.
    """
    lines = staged(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= max(1, min_chars))
        .select("doc_id", "position", F.xxhash64("key").alias("line_hash")), "line_hashes")
    shared = staged(lines.groupBy("line_hash").agg(F.count_distinct("doc_id").alias("n_docs")).where(F.col("n_docs") >= min_docs)
                    .select("line_hash"), "shared_lines")
    dropped = (
        lookup_join(lines, shared, "line_hash", "doc_id", "inner")
        .groupBy("doc_id").agg(F.collect_set("position").alias("dropped_positions"))
    )
    lost = F.coalesce(F.col("dropped_positions"), F.array().cast("array<int>"))
    parts = lines_of(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lost)
    # As the element of an array the parts have a name in the inner function, so the text is split once and not per line.
    joined = F.transform(F.array(parts), lambda held: F.array_join(F.transform(kept, lambda i: F.get(held, i)), "\n"))[0]
    return (
        docs.select("doc_id", "text", F.struct(F.lit(1).alias("_"), *carry).alias("carried"))
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.size(lost) == 0, F.coalesce("text", F.lit("")))
            .otherwise(joined).alias("text"),
            F.size(parts).cast("long").alias("n_lines"),
            F.size(lost).cast("long").alias("n_dropped"),
            *[F.col("carried").getField(c).alias(c) for c in carry],
        )
    )
