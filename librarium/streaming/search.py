"""Answering search requests and embedding covers as they arrive."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.operators import covers as cv
from librarium.operators.embedding import embed_bodies
from librarium.plans.search import search_by_text
from librarium.streaming.tables import apply_changes, has_version, read_table, write_once


def start_text_search_stream(requests: DataFrame, corpus: DataFrame, out_root: str, checkpoint: str,
                             k: int = 15, offset: int = 1, trigger: dict | None = None):
    """Answer each micro-batch of requests against the static corpus.

    The answers of batch ``b`` are written to ``<out_root>/batch=<b>`` once,
    even when the batch is replayed, so each request is answered once.  A
    request's hits depend only on it and the corpus.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_once(search_by_text(batch, corpus, k=k, offset=offset), f"{out_root}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


_STATE_COLUMNS = ("url", "fetched_at", "attempt", "status", "content_type", "error", "image_embedding")


def _latest(rows: DataFrame) -> DataFrame:
    """The latest fetch of each URL."""
    return rows.groupBy("url").agg(F.max(F.struct(*_STATE_COLUMNS[1:])).alias("__w")).select("url", "__w.*")


def start_cover_embedding_stream(spark: SparkSession, fetches: DataFrame, encoder_factory: Callable, table_root: str,
                                 checkpoint: str, batch_size: int = 64, trigger: dict | None = None):
    """Keep one current embedding per URL as download log rows arrive.

    The table holds every URL's latest fetch (its ordering fields) and the
    embedding of that fetch, null when the body is not a real cover.  Only
    URLs that a batch brings are decoded, embedded and written.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if has_version(spark, table_root, batch_id + 1):
            return
        latest = cv.latest_fetches(batch)
        vectors = embed_bodies(latest.filter("ok"), encoder_factory, batch_size)
        fresh = latest.join(vectors, "url", "left").select(*_STATE_COLUMNS)
        apply_changes(fresh, table_root, batch_id + 1, _latest)

    writer = fetches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_cover_embeddings(spark: SparkSession, table_root: str) -> DataFrame:
    """``url, image_embedding`` for every URL whose latest fetch is a real cover."""
    state = read_table(spark, table_root, _latest)
    return state.filter(F.col("image_embedding").isNotNull() & (F.size("image_embedding") > 0)).select(
        "url", "image_embedding")
