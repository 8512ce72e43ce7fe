"""Intermediate tables that several passes read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.session import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in a fresh folder under the shared work folder, and read back.

    Later passes then read the stored columns instead of computing them again,
    and so do tasks that run anew after an executor is lost.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Texts that a Python worker holds at a time; Spark's own limit of 10,000 is for short rows.
BATCH_TEXTS = 500


def small_batches(spark: SparkSession) -> None:
    """From now on, hand at most ``BATCH_TEXTS`` rows at a time to the session's Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))
