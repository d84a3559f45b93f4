"""Downloading covers once and keeping the responses for later jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from librarium.operators.covers import FETCH_LOG_SCHEMA, fetch_covers


def read_responses(spark: SparkSession, store: str) -> DataFrame:
    """The download log at ``store``, empty before the first download."""
    try:
        return spark.read.schema(FETCH_LOG_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FETCH_LOG_SCHEMA)


def download_covers(spark: SparkSession, urls: DataFrame, fetcher_factory: Callable, store: str, tasks: int | None = None) -> DataFrame:
    """Request each of ``urls`` (``image_url``) that ``store`` has no response for; return the responses to all of them.

    Responses are appended to ``store`` in the layout of the download log, so the
    cover jobs read them there.  Failures are stored too, with a null status and
    the message in ``error``, and are not tried again.  Bodies are kept byte for
    byte.  ``tasks`` bounds how many requests run at once.
    """
    known = read_responses(spark, store).select(F.col("url").alias("image_url"))
    fetch_covers(urls.join(known, "image_url", "left_anti"), fetcher_factory, tasks=tasks).write.mode("append").parquet(store)
    responses = read_responses(spark, store).select(F.col("url").alias("image_url"), "status", "content", "error")
    return responses.join(urls.select("image_url").distinct(), "image_url", "left_semi")
