"""From curated editions to cover embeddings.

Every ISBN of a curated edition becomes a cover URL.  Each distinct URL is
looked up once in the download log, decoded once and embedded once; the
embeddings are then joined back to the ISBN rows.  That final join has a
skewed side (a popular ISBN or the shared placeholder can account for a large
share of rows) against a side with one row per URL; adaptive execution either
broadcasts the per-URL side when it is small or splits the skewed partitions.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

from librarium.functions.text import COVER_URL_TEMPLATE, cover_url, cover_url_sql_body
from librarium.operators import covers as cv
from librarium.operators.editions import ISBN_CARRIED, explode_isbns
from librarium.operators.embedding import embed_bodies
from librarium.operators.imagecodec import decode_image
from librarium.operators.joins import salted_join
from librarium.session import materialize, stored
from librarium.sources.staged import read_embedding_csv, write_embedding_csv

EMBEDDING_COLUMNS = ISBN_CARRIED + ("isbn_single", "image_url", "image_embedding")


def cover_work_list(curated: DataFrame, template: str = COVER_URL_TEMPLATE) -> DataFrame:
    """One row per ISBN of every curated row with its cover ``image_url`` (null for an empty ISBN)."""
    exploded = explode_isbns(curated)
    return exploded.withColumn("image_url", cover_url(F.col("isbn_single"), template))


def cover_url_list(work: DataFrame) -> DataFrame:
    """Each distinct non-null cover URL with ``n_rows``, the ISBN rows that need it."""
    return work.filter(F.col("image_url").isNotNull()).groupBy("image_url").agg(F.count("*").alias("n_rows"))


def register_cover_url_function(spark: SparkSession, template: str = COVER_URL_TEMPLATE, name: str = "get_image_url"):
    """Make the cover URL rule callable from SQL as ``name(isbn)`` in this session.

    It is a SQL function, so queries that call it stay inside generated JVM
    code; no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(isbn STRING) RETURNS STRING RETURN {cover_url_sql_body(template)}"
    )


def cover_work_list_sql(spark: SparkSession, exploded: DataFrame, view: str = "isbn_rows") -> DataFrame:
    """The ISBN work list produced by a SQL statement over ``exploded`` using ``get_image_url``."""
    register_cover_url_function(spark)
    exploded.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT key, isbn_pos, isbn_single, get_image_url(isbn_single) AS image_url FROM {view}"
    )


def latest_of(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """The latest download of each of ``urls`` (column ``url``, distinct) that the log has.

    The log is cut down to these URLs before its attempts are compared, so
    bodies of other covers never move.
    """
    return cv.latest_fetches(fetches.join(urls, "url", "left_semi"))


def needed_fetches(work: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(needed URLs, their latest downloads)``, each with one row per URL."""
    needed = stored(cover_url_list(work).select("image_url"))
    return needed, latest_of(needed.withColumnRenamed("image_url", "url"), fetches)


def cover_fetch_errors(work: DataFrame, fetches: DataFrame, decoder=None) -> DataFrame:
    """Every needed cover URL without a usable cover, with its reason and latest status."""
    needed, latest = needed_fetches(work, fetches)
    decoded = cv.decode_bodies(latest.filter(F.col("ok")), decoder, pixels=False)
    return cv.cover_failures(needed, latest, decoded).select("image_url", "reason", "status")


def refetch_candidates(work: DataFrame, fetches: DataFrame, decoder=None) -> DataFrame:
    """Needed URLs to retry: never fetched, no response, or a server error, with the latest status and attempt.

    Of a body only its first byte goes on: enough to see whether there is one.
    """
    needed, latest = needed_fetches(work, fetches.withColumn("content", F.substring("content", 1, 1)))
    return cv.refetch_reasons(cv.cover_failures(needed, latest, None))


def embedded_covers(latest: DataFrame, encoder_factory: Callable, batch_size: int = 64, decoder=None) -> DataFrame:
    """``url, image_embedding`` for every real cover among the latest downloads; empty vectors dropped."""
    embedded = embed_bodies(latest.filter("ok"), encoder_factory, batch_size, decoder)
    return embedded.filter(F.size("image_embedding") > 0)


def cover_embeddings(curated: DataFrame, fetches: DataFrame, encoder_factory: Callable, batch_size: int = 64,
                     decoder=None, hot_rows: int = 100_000) -> DataFrame:
    """One row per curated ISBN whose cover is real, with its embedding; repeats stay repeated.

    The ISBN rows are joined to the per-URL embeddings with hot URLs (more
    than ``hot_rows`` ISBN rows, such as a shared placeholder ISBN) salted
    across tasks.  The ISBN rows feed three branches, so they are computed
    once and read back from the checkpoint folder.
    """
    work = materialize(cover_work_list(curated))
    _, latest = needed_fetches(work, fetches)
    vectors = embedded_covers(latest, encoder_factory, batch_size, decoder)
    counts = cover_url_list(work).select(F.col("image_url").alias("key"), F.col("n_rows").alias("n"))
    joined = salted_join(work, vectors, "image_url", "url", counts, hot_rows=hot_rows,
                         order_cols=("key", "isbn_pos", "isbn_single"))
    return joined.select(*EMBEDDING_COLUMNS)


def write_cover_embeddings(curated: DataFrame, fetches: DataFrame, encoder_factory: Callable, out_path: str,
                           failures_path: str, batch_size: int = 64, decoder=None) -> None:
    """Write the embedding table as headed CSV (vector as ``image_embedding_str``) and the failed URLs."""
    work = cover_work_list(curated)
    write_embedding_csv(cover_embeddings(curated, fetches, encoder_factory, batch_size, decoder), out_path)
    cover_fetch_errors(work, fetches, decoder).write.mode("errorifexists").parquet(failures_path)


EMBEDDING_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "number_of_pages" else T.StringType()) for c in ISBN_CARRIED]
    + [T.StructField("isbn_single", T.StringType()), T.StructField("image_url", T.StringType()),
       T.StructField("image_embedding_str", T.StringType())]
)


def read_cover_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The embedding table that :func:`write_cover_embeddings` wrote at ``path``."""
    return read_embedding_csv(spark, path, EMBEDDING_CSV_SCHEMA).select(*EMBEDDING_COLUMNS)


def cover_size_profile(fetches: DataFrame, decoder=None) -> DataFrame:
    """Decoded sizes of the latest successful downloads: ``width, height, covers`` (null size = undecodable).

    Shows how many downloads are 1x1 placeholders, how many do not decode,
    and which sizes the real covers come in.
    """
    latest = cv.latest_fetches(fetches).filter(F.col("ok"))
    decoded = cv.decode_bodies(latest, decoder, pixels=False)
    return decoded.groupBy("width", "height").agg(F.count("*").alias("covers"))


def register_functions(spark: SparkSession, template: str = COVER_URL_TEMPLATE, fetcher_factory: Callable | None = None,
                       encoder_factory: Callable | None = None, decoder=None) -> None:
    """Make the cover functions callable from SQL in this session.

    ``get_image_url(isbn)`` is always registered (a SQL function).  With a
    fetcher and an encoder factory, ``get_image_embedding(url)`` is registered
    too: an Arrow-batched pandas UDF that downloads, decodes and embeds the
    covers of a whole batch at once, creating the fetcher and encoder once per
    task.  A missing URL, a failed download, an undecodable body or a 1x1
    placeholder gives an empty vector; encoder errors fail the query.  For
    large runs prefer :func:`cover_embeddings`, which fetches each distinct
    URL once and stores the bytes.
    """
    register_cover_url_function(spark, template)
    if fetcher_factory is None or encoder_factory is None:
        return
    decode = decoder or decode_image

    def embed_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fetch = fetcher_factory()
        encode = encoder_factory()
        for urls in batches:
            out, images, slots = [], [], []
            for url in urls:
                out.append(np.zeros(0, dtype=np.float32))
                if not isinstance(url, str) or url == "":
                    continue
                try:
                    _, _, body = fetch(url)
                    width, height, rgb = decode(body)
                except Exception:
                    continue
                if width == 1 and height == 1:
                    continue
                images.append(np.frombuffer(rgb, dtype=np.uint8).reshape(height, width, 3))
                slots.append(len(out) - 1)
            for slot, vector in zip(slots, encode(images) if images else []):
                out[slot] = np.asarray(vector, dtype=np.float32)
            yield pd.Series(out)

    spark.udf.register("get_image_embedding", pandas_udf(embed_batches, "array<float>"))
