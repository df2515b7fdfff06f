"""Customization surveys: merge regional duplicates, drop placeholders, number choices.

Every step is a Spark job over the whole options table; grouping by survey keeps
surveys apart, so one plan cleans one survey or all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Display value meaning "let us pick", compared lower-cased and untrimmed.
CHOOSE_FOR_ME = "choose for me"

CHOICE_COLUMNS = ["value", "question_id", "field_id", "sku"]


def options_for_survey(options: DataFrame, survey_id) -> DataFrame:
    """One survey's options as ``question_id, field_id, value, sku``, repeats and NULLs kept."""
    return options.where(F.col("id") == F.lit(survey_id)).select(
        "question_id", F.col("option_id").alias("field_id"), F.col("name").alias("value"), "sku"
    )


def order_options(df: DataFrame) -> DataFrame:
    """Sorted by question, then field id, NULLs last."""
    return df.orderBy(F.asc_nulls_last("question_id"), F.asc_nulls_last("field_id"))


def survey_option_fields(options: DataFrame, survey_id) -> DataFrame:
    return order_options(options_for_survey(options, survey_id))


def collapse_regional_options(df: DataFrame, by=()) -> DataFrame:
    """One row per (``by``..., value, question_id): smallest field id and the SKU of the
    smallest-field-id row among rows that have a SKU.

    The SKU is the minimum of ``(field_id, sku)`` over rows with a SKU, so one output
    row may take its field id and its SKU from different input rows.
    """
    keyed = df.where(F.col("value").isNotNull() & F.col("question_id").isNotNull())
    return keyed.groupBy(*by, "value", "question_id").agg(
        F.min("field_id").alias("field_id"),
        F.min(F.when(F.col("sku").isNotNull(), F.struct("field_id", "sku"))).getField("sku").alias("sku"),
    )


def placeholder_reason(drop_mystery: bool = False) -> Column:
    """Why a merged choice stands for no real product, or NULL. A NULL SKU never matches."""
    reason = (
        F.when(F.coalesce(F.lower("sku").contains("surprise"), F.lit(False)), "surprise_sku")
        .when(F.coalesce(F.lower("value") == F.lit(CHOOSE_FOR_ME), F.lit(False)), "choose_for_me")
    )
    if drop_mystery:
        reason = reason.when(F.coalesce(F.lower("value").contains("mystery"), F.lit(False)), "mystery")
    return reason


def drop_placeholder_options(df: DataFrame, drop_mystery: bool = False) -> DataFrame:
    return df.where(placeholder_reason(drop_mystery).isNull())


def placeholder_options(merged: DataFrame, drop_mystery: bool = False) -> DataFrame:
    """Merged choices that the cleaning drops, with the first reason."""
    return merged.withColumn("reason", placeholder_reason(drop_mystery)).where(F.col("reason").isNotNull())


def with_option_index(df: DataFrame, by=()) -> DataFrame:
    """``nth_alt``: zero-based position within a question by field id, then value.

    A NULL field id sorts last and gets a NULL index.
    """
    w = Window.partitionBy(*by, "question_id").orderBy(F.asc_nulls_last("field_id"), "value")
    idx = (F.row_number().over(w) - 1).cast("int")
    return df.withColumn("nth_alt", F.when(F.col("field_id").isNotNull(), idx))


def survey_choices(options: DataFrame, survey_id, drop_mystery: bool = False) -> DataFrame:
    """One survey's cleaned, numbered choices, sorted by question and field id."""
    merged = collapse_regional_options(options_for_survey(options, survey_id))
    cleaned = drop_placeholder_options(merged, drop_mystery)
    return order_options(with_option_index(cleaned)).select(*CHOICE_COLUMNS, "nth_alt")


def survey_choices_all(options: DataFrame, drop_mystery: bool = False) -> DataFrame:
    """Cleaned, numbered choices of every survey in one plan, keyed by ``survey_id``."""
    renamed = options.select(
        F.col("id").alias("survey_id"), "question_id",
        F.col("option_id").alias("field_id"), F.col("name").alias("value"), "sku",
    )
    merged = collapse_regional_options(renamed, by=("survey_id",))
    cleaned = drop_placeholder_options(merged, drop_mystery)
    return with_option_index(cleaned, by=("survey_id",)).select("survey_id", *CHOICE_COLUMNS, "nth_alt")


def survey_option_gaps(options: DataFrame) -> DataFrame:
    """Per survey and question: options, NULL names, NULL SKUs and names used more than once."""
    per_name = options.groupBy("id", "question_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sku").isNull()).alias("n_null_sku")
    )
    return per_name.groupBy("id", "question_id").agg(
        F.sum("n").cast("long").alias("options"),
        F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_names"),
        F.sum("n_null_sku").cast("long").alias("null_skus"),
        F.count_if(F.col("name").isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_names"),
    )
