"""From a table of documents to a training mix, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``,
where ``folder`` holds the other tables, and returns a DataFrame with the
columns of ``docs``.  ``run`` applies them all to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from librarium.llm import contamination, language, lines, mixing, near_copies
from librarium.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language a model fitted on the labelled ones cannot tell."""
    return language.keep_known_languages(docs, docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    return lines.drop_repeated_lines(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that benchmark passages make up a twentieth of."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out documents so that their sources reach their share of words."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("line dedup", unrepeated_lines),
    ("near copies", one_of_near_copies),
    ("decontamination", uncontaminated),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
