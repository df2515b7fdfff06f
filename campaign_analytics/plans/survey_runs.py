"""Jobs over customization survey options.

Single-survey jobs take ``survey_id``; without one they use the smallest survey
id in the table, resolved inside the plan as a scalar subquery, so no value
travels through Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.operators import surveys
from campaign_analytics.plans import storage
from campaign_analytics.plans.feature_runs import features_for
from campaign_analytics.plans.inputs import output_dir, run_date, tables


def _options(spark: SparkSession, data_dir: str, survey_id):
    (options,) = tables(spark, data_dir, "survey_options")
    if survey_id is None:
        survey_id = options.agg(F.min("id")).scalar()
    return options, survey_id


def survey_option_fields(spark: SparkSession, data_dir: str, survey_id=None) -> DataFrame:
    options, sid = _options(spark, data_dir, survey_id)
    return surveys.survey_option_fields(options, sid)


def regional_option_merge(spark: SparkSession, data_dir: str, survey_id=None) -> DataFrame:
    options, sid = _options(spark, data_dir, survey_id)
    merged = surveys.collapse_regional_options(surveys.options_for_survey(options, sid))
    return merged.select(*surveys.CHOICE_COLUMNS)


def placeholder_options(spark: SparkSession, data_dir: str, survey_id=None, drop_mystery: bool = False) -> DataFrame:
    return surveys.placeholder_options(regional_option_merge(spark, data_dir, survey_id), drop_mystery)


def survey_choices(spark: SparkSession, data_dir: str, survey_id=None, drop_mystery: bool = False) -> DataFrame:
    options, sid = _options(spark, data_dir, survey_id)
    return surveys.survey_choices(options, sid, drop_mystery)


def survey_choices_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned choices of every survey, written partitioned by ``survey_id``; returns the written rows.

    Rows are range-partitioned by (survey, question, value) before the write:
    each survey's rows stay contiguous, so it lands in few files, and a survey
    with very many options is still split over several tasks.
    """
    (options,) = tables(spark, data_dir, "survey_options")
    choices = surveys.survey_choices_all(options)
    path = f"{output_dir(spark, 'survey_choices', out_dir)}/survey_choices"
    clustered = choices.repartitionByRange("survey_id", "question_id", "value")
    clustered.write.mode("overwrite").partitionBy("survey_id").parquet(path)
    return storage.read_as(spark, path, choices.schema)


def survey_option_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    (options,) = tables(spark, data_dir, "survey_options")
    return surveys.survey_option_gaps(options)


def survey_choice_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every survey's cleaned choices with the features of the SKU that each one ships, as input to a choice model.

    A choice without a SKU or without features stays with NULL features; a SKU with
    several feature rows repeats its choice.
    """
    (options,) = tables(spark, data_dir, "survey_options")
    choices = surveys.survey_choices_all(options)
    features = features_for(spark, data_dir, run_date(spark, data_dir, as_of))
    return choices.join(features, "sku", "left").select(*choices.columns, *[c for c in features.columns if c != "sku"])
