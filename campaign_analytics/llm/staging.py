"""Tables written between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaign_analytics.plans.storage import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of this run and read again.

    Later steps, and tasks repeated after the loss of an executor, read the
    files instead of computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
