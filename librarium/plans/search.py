"""Searching the cover corpus by text or by cover image.

A request's query vector stands for the encoded text or cover.  The corpus is
the cover embedding table; only rows whose vector can be indexed (non-null,
512 elements, no null or NaN) take part.  Requests whose vector is unusable
get no hits.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.functions.vectors import COLLECTION_DIM, title_reason, vector_reason
from librarium.operators import nearest as near
from librarium.operators.embedding import embed_texts
from librarium.plans.covers import embedded_covers, latest_of
from librarium.session import materialize, stored

TEXT = "text"
#: Different vectors of one title that a task holds in memory.
TITLE_ROWS = 4096


def valid_corpus(covers: DataFrame, dim: int = COLLECTION_DIM) -> DataFrame:
    """Cover rows whose vector can be indexed; the title is not checked."""
    return covers.filter(vector_reason(F.col("image_embedding"), dim).isNull())


def collection_rows(covers: DataFrame, dim: int = COLLECTION_DIM) -> DataFrame:
    """Cover rows the vector collection accepts: a usable vector and a title of at most 500 bytes."""
    return valid_corpus(covers, dim).filter(title_reason(F.col("title")).isNull())


def request_mode():
    """``'text'`` when the criterion, lower-cased without trimming, is ``text``; else ``'image'``."""
    return F.when(F.lower(F.col("criterion")) == TEXT, F.lit("text")).otherwise(F.lit("image"))


def searchable(requests: DataFrame, mode: str | None = None, dim: int = COLLECTION_DIM) -> DataFrame:
    """Requests with a usable query vector, optionally only those of one mode."""
    df = requests.filter(vector_reason(F.col("query_embedding"), dim).isNull())
    if mode is not None:
        df = df.filter(request_mode() == mode)
    return df.select("query_id", "query_embedding")


def request_validation(requests: DataFrame, dim: int = COLLECTION_DIM) -> DataFrame:
    """``query_id, mode, status``: whether each request can be searched, and why not."""
    text = F.col("query_text")
    status = (
        F.when((request_mode() == "text") & (text.isNull() | text.rlike(r"(?U)^\s*$")), F.lit("empty_text"))
        .when(F.col("query_embedding").isNull(), F.lit("no_embedding"))
        .otherwise(F.coalesce(vector_reason(F.col("query_embedding"), dim), F.lit("ok")))
    )
    status = F.when(status == "null_vector", F.lit("no_embedding")).otherwise(status)
    return requests.select("query_id", request_mode().alias("mode"), status.alias("status"))


def score_pairs(requests: DataFrame, covers: DataFrame) -> DataFrame:
    """Every usable request against every usable corpus row: ``cos_sim`` and squared ``l2``."""
    return near.pairs(valid_corpus(covers), searchable(requests))


def dedupe_hits(pairs: DataFrame) -> DataFrame:
    """Collapse a query's pairs with equal title and score to the one with the smallest URL."""
    return pairs.groupBy("query_id", "title", "cos_sim").agg(F.min("image_url").alias("image_url")).select(
        "query_id", "image_url", "title", "cos_sim"
    )


def distinct_hits(requests: DataFrame, covers: DataFrame) -> DataFrame:
    """The pairs of :func:`score_pairs` as :func:`dedupe_hits` collapses them, without moving all pairs.

    Covers with the same title and vector always score the same, so only the
    least URL of them is scored.  Titles with more than ``TITLE_ROWS`` vectors,
    too many for a task's memory, are compared from disk.
    """
    rows = stored(valid_corpus(covers).groupBy("title", "image_embedding").agg(F.min("image_url").alias("image_url")))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // near.ROWS)
    large = stored(rows.groupBy(F.col("title").alias("large")).count().filter(F.col("count") > TITLE_ROWS).select("large"))
    titles = large.count()
    if not titles:
        return near.distinct_pairs(rows, searchable(requests), tasks)
    of = lambda how: rows.join(F.broadcast(large), rows["title"].eqNullSafe(large["large"]), how)
    return near.distinct_pairs(of("left_anti"), searchable(requests), tasks).union(
        near.distinct_pairs(of("left_semi"), searchable(requests), min(tasks, 4 * titles), large=True))


def top_k_cosine(requests: DataFrame, covers: DataFrame, k: int = 4, offset: int = 0) -> DataFrame:
    """The ``k`` highest-cosine corpus rows per request (after skipping ``offset``), no de-duplication."""
    corpus = valid_corpus(covers)
    found = near.candidates(corpus, searchable(requests), near.COSINE, offset + k, carry=("image_url", "title"))
    parts = [near.ranked(part, k, offset).select("query_id", "rank", "image_url", "title", F.col("score").alias("cos_sim"))
             for part in found]
    return near.union(parts, corpus, "query_id long, rank int, image_url string, title string, cos_sim double")


def _with_rows(covers: DataFrame) -> DataFrame:
    return covers.withColumn("row", near.row_number_of("image_url", "title", "description"))


def similar_covers_of(vectors: DataFrame, covers: DataFrame, k: int = 4, offset: int = 0) -> DataFrame:
    """The covers nearest to each of ``vectors`` (``query_id, query_embedding``) by cosine, with their display fields.

    Rows with the same title and score show once, as the one with the least
    URL.  Returns positions ``offset + 1`` to ``offset + k``, numbered from 1.
    Vectors that cannot be compared give no rows.
    """
    usable = vectors.filter(vector_reason(F.col("query_embedding")).isNull()).select("query_id", "query_embedding")
    corpus = _with_rows(covers)
    found = near.candidates(valid_corpus(corpus), usable, near.COSINE, offset + k, once=True)
    parts = [near.with_text(near.ranked(near.titles_once(part), k, offset), corpus).select(
        "query_id", "rank", "title", "description", "image_url", F.col("score").alias("cos_sim")) for part in found]
    return near.union(parts, corpus, "query_id long, rank int, title string, description string, image_url string, cos_sim double")


def search_by_text(requests: DataFrame, covers: DataFrame, k: int = 4, offset: int = 0) -> DataFrame:
    """Exact text-to-cover search (requests whose criterion is ``text``)."""
    return similar_covers_of(requests.filter(request_mode() == "text"), covers, k, offset)


def search_by_image(requests: DataFrame, covers: DataFrame, k: int = 4, offset: int = 0) -> DataFrame:
    """Exact cover-to-cover search (requests with any other criterion)."""
    return similar_covers_of(requests.filter(request_mode() == "image"), covers, k, offset)


def encoded_texts(requests: DataFrame, encoder_factory: Callable, batch_size: int = 64) -> DataFrame:
    """``query_id, query_embedding`` of every text request, encoded exactly as typed.

    Each distinct text is encoded once.  A null or empty text, and one that the
    encoder rejects, has a null vector.
    """
    typed = requests.filter(request_mode() == "text").select("query_id", "query_text")
    texts = typed.filter("query_text != ''").select("query_text").distinct()
    vectors = embed_texts(texts, encoder_factory, batch_size, key="query_text", out="query_embedding")
    return typed.join(vectors, "query_text", "left").select("query_id", "query_embedding")


def search_typed_text(requests: DataFrame, covers: DataFrame, encoder_factory: Callable, k: int = 4, offset: int = 0,
                      batch_size: int = 64) -> DataFrame:
    """The covers most similar to what each text request says; the requests' own vectors are not used.

    The encoded requests are stored, because the search reads them in chunks.
    """
    return similar_covers_of(materialize(encoded_texts(requests, encoder_factory, batch_size)), covers, k, offset)


def search_cover_urls(requests: DataFrame, fetches: DataFrame, covers: DataFrame, encoder_factory: Callable, k: int = 4,
                      offset: int = 0, batch_size: int = 64, decoder: Callable | None = None) -> DataFrame:
    """The covers most similar to the one at each image request's URL; the requests' own vectors are not used.

    Only downloads of requested URLs are read, decoded and encoded, each URL
    once.  A URL without a real cover gives no rows.
    """
    asked = materialize(requests.filter(request_mode() == "image").filter("image_url is not null").select("query_id", "image_url"))
    latest = latest_of(asked.select(F.col("image_url").alias("url")).distinct(), fetches)
    vectors = embedded_covers(latest, encoder_factory, batch_size, decoder)
    encoded = asked.join(vectors, asked["image_url"] == vectors["url"]).select("query_id", F.col("image_embedding").alias("query_embedding"))
    return similar_covers_of(materialize(encoded), covers, k, offset)


def top_k_l2(requests: DataFrame, covers: DataFrame, k: int = 3) -> DataFrame:
    """The exact ``k`` nearest collection rows by squared L2 for each text request."""
    corpus = collection_rows(covers)
    found = near.candidates(corpus, searchable(requests, "text"), near.L2, k, carry=("image_url", "title"))
    parts = [near.ranked(part, k).select("query_id", "rank", "image_url", "title", distance()) for part in found]
    return near.union(parts, corpus, "query_id long, rank int, image_url string, title string, distance double")


def distance():
    """The squared distance behind an L2 score."""
    return (F.lit(0.0) - F.col("score")).alias("distance")


def attach_fields(requests: DataFrame, covers: DataFrame, k: int = 3) -> DataFrame:
    """Exact L2 hits of each text request with the display fields of their own corpus rows."""
    corpus = _with_rows(covers)
    found = near.candidates(collection_rows(corpus), searchable(requests, "text"), near.L2, k)
    parts = [near.with_text(near.ranked(part, k).withColumn("rows", F.array("row")).drop("row"), corpus).select(
        "query_id", "rank", "title", "description", "image_url", distance()) for part in found]
    return near.union(parts, corpus, "query_id long, rank int, title string, description string, image_url string, distance double")
