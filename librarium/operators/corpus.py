"""Preparing the search corpus and the vector collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.functions.vectors import COLLECTION_DIM, COLLECTION_MAX_TITLE_BYTES, title_reason, vector_reason


def drop_empty_embeddings(df: DataFrame, col: str = "image_embedding") -> DataFrame:
    """Keep rows whose vector is non-null with at least one element; values are not checked here."""
    return df.filter(F.col(col).isNotNull() & (F.size(col) > 0))


def validate_vectors(covers: DataFrame, dim: int = COLLECTION_DIM,
                     max_title_bytes: int = COLLECTION_MAX_TITLE_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` against the collection's limits; ``rejected`` carries the first failing ``reason``."""
    reason = F.coalesce(vector_reason(F.col("image_embedding"), dim), title_reason(F.col("title"), max_title_bytes))
    flagged = covers.withColumn("reason", reason)
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


def dedupe_corpus(corpus: DataFrame) -> DataFrame:
    """One row per (title, vector): the one with the smallest ``image_url``, then ``key``, then ``isbn_single``.

    Grouping on the vector itself is a hash aggregate with a map-side combine,
    so even a cover repeated across a large share of rows is reduced on each
    task before the shuffle.
    """
    cols = corpus.columns
    first = ["image_url", "key", "isbn_single"]
    rest = [c for c in cols if c not in first and c not in ("title", "image_embedding")]
    kept = corpus.groupBy("title", "image_embedding").agg(F.min(F.struct(*first, *rest)).alias("__r"))
    return kept.select("title", "image_embedding", "__r.*").select(*cols)


def collection_table(covers: DataFrame, dim: int = COLLECTION_DIM,
                     max_title_bytes: int = COLLECTION_MAX_TITLE_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(collection, rejected)`` for the vector collection.

    ``collection`` has ``id, title, image_embedding`` for every valid row,
    repeats kept as separate rows; ids are unique (partition index in the
    upper bits, position in the partition below), and a deterministic scan
    gives the same ids when a task is retried.  ``rejected`` keeps the other
    rows with their ``reason``.
    """
    valid, rejected = validate_vectors(covers, dim, max_title_bytes)
    return valid.select(F.monotonically_increasing_id().alias("id"), "title", "image_embedding"), rejected
