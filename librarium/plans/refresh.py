"""Keeping the cover embedding table up to date without encoding everything again."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.operators import covers as cv
from librarium.operators.embedding import embed_bodies
from librarium.operators.joins import salted_join
from librarium.plans.covers import EMBEDDING_COLUMNS, cover_url_list, cover_work_list, embedded_covers, latest_of
from librarium.plans.curation import recent_fiction
from librarium.plans.search import valid_corpus
from librarium.session import stored


def refresh_embeddings(spark: SparkSession, catalogue: DataFrame, embeddings: DataFrame, fetches: DataFrame,
                       encoder_factory: Callable, out_path: str, batch_size: int = 64, decoder: Callable | None = None,
                       hot_rows: int = 100_000) -> DataFrame:
    """Write the embedding table of ``catalogue``'s recent fiction to a new ``out_path``, and return it.

    ``catalogue`` has one current record per key, after any delta files.  A
    cover whose URL has a usable vector in ``embeddings`` keeps it (the smallest of
    several).  Only the others are looked up in the download log, decoded
    and encoded.  Records that left the catalogue or no longer qualify have no
    rows, nor have ISBNs without a real cover.  All columns but the vector come from the catalogue.
    Refreshing the result again changes nothing.
    """
    work = stored(cover_work_list(recent_fiction(catalogue)))
    counts = stored(cover_url_list(work))
    needed = counts.select(F.col("image_url").alias("url"))
    usable = valid_corpus(embeddings).select(F.col("image_url").alias("url"), "image_embedding").join(needed, "url", "left_semi")
    known = stored(usable.groupBy("url").agg(F.min("image_embedding").alias("image_embedding")))
    missing = stored(needed.join(known, "url", "left_anti"))
    fresh = stored(embedded_covers(latest_of(missing, fetches), encoder_factory, batch_size, decoder))
    joined = salted_join(work, known.union(fresh), "image_url", "url", counts.select(F.col("image_url").alias("key"), F.col("n_rows").alias("n")),
                         hot_rows=hot_rows, order_cols=("key", "isbn_pos", "isbn_single"))
    joined.select(*EMBEDDING_COLUMNS).write.parquet(out_path)
    return spark.read.parquet(out_path)


def renew_embeddings(spark: SparkSession, embeddings: DataFrame, fetches: DataFrame, encoder_factory: Callable, out_path: str,
                     batch_size: int = 64, decoder: Callable | None = None) -> DataFrame:
    """Write ``embeddings`` to a new ``out_path`` with covers encoded again whose picture was replaced, and return the table.

    A stored vector counts as made from its URL's first real download.  The
    cover has changed when the latest download is real and shows another
    picture; the same picture in another file format is no change.  All other rows stay as
    they are.  Bodies are decoded only for URLs that ever answered with two different ones.
    """
    urls = stored(embeddings.select(F.col("image_url").alias("url")).distinct())
    asked = fetches.join(urls, "url", "left_semi")
    answered = asked.filter("status = 200 and length(content) > 0")
    several = answered.groupBy("url").agg(F.min(F.xxhash64("content")).alias("x"), F.max(F.xxhash64("content")).alias("y")).filter("x != y")
    several = stored(several.select("url"))
    real = cv.with_picture(answered.join(several, "url", "left_semi").select("url", "fetched_at", "attempt", "content"), decoder)
    first = real.filter("picture is not null").groupBy("url").agg(F.min(F.struct("fetched_at", "attempt", "picture")).alias("first"))
    latest = stored(latest_of(several, fetches).filter("ok").select("url", "content"))
    now = cv.with_picture(latest, decoder).filter("picture is not null")
    changed = stored(now.join(first, "url").filter("picture != first.picture").select("url"))
    fresh = stored(embed_bodies(latest.join(changed, "url", "left_semi"), encoder_factory, batch_size, decoder).withColumnRenamed(
        "image_embedding", "fresh"))
    renewed = embeddings.join(fresh, embeddings["image_url"] == fresh["url"], "left").withColumn(
        "image_embedding", F.coalesce("fresh", "image_embedding"))
    renewed.select(*embeddings.columns).write.parquet(out_path)
    return spark.read.parquet(out_path)
