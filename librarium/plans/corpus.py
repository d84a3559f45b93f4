"""From a raw dump to a loaded vector collection, with every stage stored."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from librarium.operators.corpus import collection_table
from librarium.plans import covers, curation
from librarium.sources.collection import write_vector_collection
from librarium.sources.staged import read_embedding_csv


def build_search_corpus(spark: SparkSession, dump: DataFrame, fetches: DataFrame, encoder_factory: Callable,
                        root: str, batch_size: int = 64, shards: int = 500) -> DataFrame:
    """Curate, embed and load, writing each stage below ``root``.

    1. ``staged``: recent fiction as ``shards`` headed CSV files (read back with its schema);
    2. ``embeddings``: the cover embedding table as headed CSV, and ``failures``: each needed URL
       without a real cover, with its reason;
    3. ``collection``: the vector collection, recreated, with unique ids; ``rejected``: rows it
       refused, with their reason.

    Each stage reads the previous stage's files, so a failed run can be
    picked up from the last stage that finished.
    """
    staged = f"{root}/staged"
    curation.stage_recent_fiction(dump, staged, shards=shards)
    curated = curation.read_curated(spark, staged)
    covers.write_cover_embeddings(curated, fetches, encoder_factory, f"{root}/embeddings", f"{root}/failures",
                                  batch_size=batch_size)
    embedded = read_embedding_csv(spark, f"{root}/embeddings", covers.EMBEDDING_CSV_SCHEMA)
    valid, rejected = collection_table(embedded)
    write_vector_collection(spark, valid, f"{root}/collection", rejected, f"{root}/rejected")
    return spark.read.parquet(f"{root}/collection")
