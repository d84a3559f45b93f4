"""A cover embedding run that can be stopped and restarted without redoing work.

The needed URLs are split into buckets by a hash of the URL.  Each round takes
one unfinished bucket through two durable steps:

1. *fetch*: the latest download of each URL not yet stored is written to the
   ``bodies`` store (or its failure to ``failures``);
2. *embed*: stored bodies without an embedding are decoded and embedded, and
   the vectors (or decode failures) are appended to the stores.

Every store is a Parquet folder below ``state_dir`` and each append is one
committed Spark write, so a stop leaves either a whole round step or nothing.
On restart, URLs already in a store are skipped by anti-joins.  The final
table is written once, when every needed URL has an embedding or a failure.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.operators import covers as cv
from librarium.operators.embedding import embed_images
from librarium.plans.covers import EMBEDDING_COLUMNS, cover_work_list, needed_fetches

_BODY_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("bucket", T.IntegerType()),
     T.StructField("content", T.BinaryType())]
)
_VECTOR_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("image_embedding", T.ArrayType(T.FloatType()))]
)
_FAILURE_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("reason", T.StringType())])


def _store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def resume_cover_embeddings(
    spark: SparkSession, curated: DataFrame, fetches: DataFrame, encoder_factory: Callable, state_dir: str,
    out_path: str, buckets: int = 16, batch_size: int = 64, max_rounds: int | None = None, decoder=None,
) -> bool:
    """Advance a stoppable cover embedding run; return True once the final table is written.

    ``max_rounds`` limits how many bucket steps this call performs, which is
    how a stop is simulated; calling again with the same ``state_dir``
    continues where the last call stopped.
    """
    bodies_path, vectors_path, failures_path = (f"{state_dir}/{n}" for n in ("bodies", "vectors", "failures"))
    work = cover_work_list(curated)
    needed, latest = needed_fetches(work, fetches)
    needed = needed.select(F.col("image_url").alias("url"), F.pmod(F.xxhash64("image_url"), F.lit(buckets)).cast("int").alias("bucket"))
    rounds = 0
    for bucket in range(buckets):
        if max_rounds is not None and rounds >= max_rounds:
            return False
        mine = needed.filter(F.col("bucket") == bucket)
        failures = _store(spark, failures_path, _FAILURE_SCHEMA)
        bodies = _store(spark, bodies_path, _BODY_SCHEMA)
        to_fetch = mine.join(bodies.select("url"), "url", "left_anti").join(failures.select("url"), "url", "left_anti")
        fetched = to_fetch.join(latest, "url", "left")
        if not fetched.isEmpty():
            downloads = cv.cover_failures(to_fetch.withColumnRenamed("url", "image_url"), latest, None)
            downloads.select(F.col("image_url").alias("url"), "reason").write.mode("append").parquet(failures_path)
            fetched.filter(F.col("ok")).select("url", "bucket", "content").write.mode("append").parquet(bodies_path)
            rounds += 1
            if max_rounds is not None and rounds >= max_rounds:
                return False
        bodies = _store(spark, bodies_path, _BODY_SCHEMA).filter(F.col("bucket") == bucket)
        vectors = _store(spark, vectors_path, _VECTOR_SCHEMA)
        failures = _store(spark, failures_path, _FAILURE_SCHEMA)
        to_embed = bodies.join(vectors.select("url"), "url", "left_anti").join(failures.select("url"), "url", "left_anti")
        if not to_embed.isEmpty():
            decoded = cv.decode_bodies(to_embed, decoder)
            verdict = F.when(F.col("decode_error").isNotNull(), F.lit("undecodable")).when(
                (F.col("width") == 1) & (F.col("height") == 1), F.lit("placeholder"))
            decoded.select("url", verdict.alias("reason")).filter(F.col("reason").isNotNull()).write.mode(
                "append").parquet(failures_path)
            real = cv.drop_placeholder_covers(decoded.filter(F.col("decode_error").isNull()))
            embed_images(real, encoder_factory, batch_size=batch_size).write.mode("append").parquet(vectors_path)
            rounds += 1
    vectors = _store(spark, vectors_path, _VECTOR_SCHEMA).filter(F.size("image_embedding") > 0)
    final = work.join(vectors, work["image_url"] == vectors["url"]).select(*EMBEDDING_COLUMNS)
    final.write.mode("overwrite").parquet(out_path)
    return True
