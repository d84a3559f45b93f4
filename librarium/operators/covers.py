"""Cover downloads: the latest outcome per URL, decoding, and why a cover is missing.

The fetch log can hold many attempts per URL (retries, refetches, repeats) and
a few URLs are requested far more than others.  The latest attempt is chosen
with a grouped ``max`` over an ordering struct, which Spark pre-aggregates on
every task, so a hot URL never lands whole on one reducer.  After that step
each URL is one row, and every later join on URL is between unique keys.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.operators.imagecodec import decode_image

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("rgb", T.BinaryType()),
        T.StructField("decode_error", T.StringType()),
    ]
)


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """One row per URL: its latest attempt (greatest ``fetched_at``, then ``attempt``) and ``ok``.

    ``ok`` is true when the status is 200 and the body is non-empty.  Exact
    repeated rows cannot change the winner; rows still tied are broken by the
    remaining columns so the choice is deterministic.
    """
    order = F.struct("fetched_at", "attempt", "status", "content_type", "error", "content")
    latest = fetches.groupBy("url").agg(F.max(order).alias("__w"))
    ok = (F.col("__w.status") == 200) & F.col("__w.content").isNotNull() & (F.length("__w.content") > 0)
    return latest.select(
        "url",
        F.col("__w.fetched_at").alias("fetched_at"),
        F.col("__w.attempt").alias("attempt"),
        F.col("__w.status").alias("status"),
        F.col("__w.content_type").alias("content_type"),
        F.col("__w.content").alias("content"),
        F.col("__w.error").alias("error"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def fetch_covers(urls: DataFrame, fetcher_factory: Callable, attempt: int = 1, url_col: str = "image_url",
                 tasks: int | None = None) -> DataFrame:
    """Download each distinct URL once with a supplied fetcher; returns rows in the fetch-log layout.

    ``fetcher_factory()`` is called once per task and returns ``fetch(url) ->
    (status, content_type, content)``; an exception is recorded as ``error``
    with a null status, and the job continues.  URLs are made distinct first
    and spread over ``tasks`` partitions, which also bounds how many requests
    run at once.  Downloads have side effects, so callers should store the
    result (for example append it to the fetch log) before using it further.
    """
    import datetime

    distinct = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    if tasks:
        distinct = distinct.repartition(tasks, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for batch in batches:
            rows = []
            for url in batch["url"]:
                when = datetime.datetime.now()
                try:
                    status, content_type, content = fetch(url)
                    rows.append((url, attempt, when, status, content_type, content, None))
                except Exception as exc:
                    rows.append((url, attempt, when, None, None, None, str(exc)))
            frame = pd.DataFrame(rows, columns=FETCH_LOG_SCHEMA.fieldNames())
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return distinct.mapInPandas(run, FETCH_LOG_SCHEMA)


def _decoder_batches(decoder: Callable[[bytes], tuple], keep_pixels: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            widths, heights, pixels, errors = [], [], [], []
            for body in batch["content"]:
                try:
                    w, h, rgb = decoder(body)
                    widths.append(int(w))
                    heights.append(int(h))
                    pixels.append(bytes(rgb) if keep_pixels else None)
                    errors.append(None)
                except ValueError as exc:
                    widths.append(None)
                    heights.append(None)
                    pixels.append(None)
                    errors.append(str(exc) or "undecodable")
            yield pd.DataFrame(
                {
                    "url": batch["url"],
                    "width": pd.array(widths, dtype="Int32"),
                    "height": pd.array(heights, dtype="Int32"),
                    "rgb": pixels,
                    "decode_error": errors,
                }
            )

    return run


def decode_bodies(fetched: DataFrame, decoder: Callable[[bytes], tuple] | None = None, pixels: bool = True) -> DataFrame:
    """Decode the ``content`` of each row into RGB pixels, keeping every row.

    Output columns: ``url, width, height, rgb, decode_error``; the pixel
    columns are null and ``decode_error`` says why when the body does not
    decode.  Decoding runs in Arrow batches on the executors; the decoder is a
    plain function of the bytes (by default the built-in PNG and GIF reader).
    Without ``pixels`` only the sizes are returned, and ``rgb`` is null.
    """
    run = _decoder_batches(decoder or decode_image, pixels)
    return fetched.select("url", "content").mapInPandas(run, DECODED_SCHEMA)


def decode_covers(latest: DataFrame, decoder: Callable[[bytes], tuple] | None = None) -> DataFrame:
    """``url, width, height, rgb`` for every latest download (status 200, non-empty body) that decodes."""
    decoded = decode_bodies(latest.filter(F.col("ok")), decoder)
    return decoded.filter(F.col("decode_error").isNull()).select("url", "width", "height", "rgb")


def with_picture(fetched: DataFrame, decoder: Callable[[bytes], tuple] | None = None) -> DataFrame:
    """``fetched`` with ``picture`` in place of ``content``: a digest of the cover's size and pixels.

    Equal pictures have equal digests, whatever their file format.  Bodies that do not decode and 1x1 placeholders have none.
    """
    decode = decoder or decode_image

    def digest(body: bytes | None) -> str | None:
        try:
            width, height, rgb = decode(body or b"")
        except ValueError:
            return None
        return None if (width, height) == (1, 1) else hashlib.sha256(f"{width}x{height} ".encode() + bytes(rgb)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([digest(body.as_py()) for body in batch.column("content")], pa.string())
            kept = [name for name in batch.schema.names if name != "content"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), found], [*kept, "picture"])

    fields = [f for f in fetched.schema.fields if f.name != "content"]
    return fetched.select(*[f.name for f in fields], "content").mapInArrow(run, T.StructType([*fields, T.StructField("picture", T.StringType())]))


def drop_placeholder_covers(decoded: DataFrame) -> DataFrame:
    """Drop the 1x1 placeholder images served for unknown ISBNs; 1x2 and 2x1 stay."""
    return decoded.filter(~((F.col("width") == 1) & (F.col("height") == 1)))


def cover_failures(needed: DataFrame, latest: DataFrame, decoded: DataFrame | None, url_col: str = "image_url") -> DataFrame:
    """Needed URLs without a usable cover, each with the first reason that applies.

    ``needed`` has one row per URL; ``decoded`` is :func:`decode_bodies` over
    the latest successful downloads.  Reasons, in order: ``not_fetched``,
    ``no_response``, ``http_status``, ``empty_body``, ``undecodable``,
    ``placeholder``.  Also returns the latest ``status`` and ``attempt``.
    Without ``decoded`` only the download reasons are given.
    """
    joined = needed.select(F.col(url_col).alias("url")).join(
        latest.select("url", "status", "attempt", "content", F.lit(True).alias("__seen")), "url", "left"
    )
    if decoded is None:
        joined = joined.withColumns({"width": F.lit(0), "height": F.lit(0), "decode_error": F.lit(None).cast("string")})
    else:
        joined = joined.join(decoded.select("url", "width", "height", "decode_error"), "url", "left")
    reason = (
        F.when(F.col("__seen").isNull(), F.lit("not_fetched"))
        .when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("content").isNull() | (F.length("content") == 0), F.lit("empty_body"))
        .when(F.col("decode_error").isNotNull() | F.col("width").isNull(), F.lit("undecodable"))
        .when((F.col("width") == 1) & (F.col("height") == 1), F.lit("placeholder"))
    )
    return joined.select(
        F.col("url").alias(url_col), reason.alias("reason"), "status", F.col("attempt").alias("last_attempt")
    ).filter(F.col("reason").isNotNull())


def refetch_reasons(failures: DataFrame, url_col: str = "image_url") -> DataFrame:
    """Failures worth retrying: never fetched, no response, or a 5xx status."""
    transient = F.when(F.col("reason").isin("not_fetched", "no_response"), F.col("reason")).when(
        (F.col("reason") == "http_status") & F.col("status").between(500, 599), F.lit("server_error")
    )
    return failures.select(url_col, transient.alias("reason"), "status", "last_attempt").filter(
        F.col("reason").isNotNull()
    )
