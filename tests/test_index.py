"""Inverted-file index laws on the small tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from librarium.operators import nearest
from librarium.plans import search
from librarium.plans.jobs import table


@pytest.fixture(scope="module")
def frames(spark, tables):
    folder = tables["sf0.01"]
    return table(spark, folder, "search_requests"), table(spark, folder, "cover_vectors")


def test_exact_search_over_a_corpus_without_valid_vectors(spark, frames):
    requests, covers = frames
    broken = covers.withColumn("image_embedding", F.slice("image_embedding", 1, 5))
    assert search.search_by_text(requests, broken, k=15, offset=1).count() == 0
    assert search.score_pairs(requests, broken).count() == 0
    assert search.top_k_l2(requests, broken).count() == 0


def test_cell_numbers_count_towards_the_size_of_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK_BYTES", 40_000)
    cells = F.sequence(F.lit(0), F.lit(99))
    requests = spark.range(1000).select(F.col("id").alias("query_id"), F.array(F.lit(1.0)).alias("query_embedding"), cells.alias("cells"))
    chunks = [len(part) for part in nearest._chunks(requests)]
    assert sum(chunks) == 1000 and max(chunks) < 200
