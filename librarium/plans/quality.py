"""How good the searches are, by people's judgements and by what the corpus holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.plans.search import valid_corpus


def search_precision(searches: dict[str, DataFrame], judgements: DataFrame) -> DataFrame:
    """``search, requests, judged, relevant, precision`` for the hits (``query_id, image_url``) of each named search.

    Hits that nobody judged are left out.  ``precision`` is the mean of the
    requests' shares of relevant hits, null without a judged hit.
    """
    hits = None
    for name, found in searches.items():
        part = found.select(F.lit(name).alias("search"), "query_id", "image_url")
        hits = part if hits is None else hits.union(part)
    known = judgements.filter("relevant is not null").select("query_id", "image_url", "relevant").distinct()
    by_request = hits.join(known, ["query_id", "image_url"]).groupBy("search", "query_id").agg(
        F.count("*").alias("judged"), F.count_if("relevant").alias("relevant"))
    summed = by_request.groupBy("search").agg(
        F.count("*").alias("requests"), F.sum("judged").alias("judged"), F.sum("relevant").alias("relevant"),
        F.avg(F.col("relevant") / F.col("judged")).alias("precision"))
    names = judgements.sparkSession.createDataFrame([(name,) for name in searches], "search string")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return names.join(summed, "search", "left").select("search", count("requests"), count("judged"), count("relevant"), "precision")


def title_collisions(covers: DataFrame) -> DataFrame:
    """``title, vectors, editions``: titles that different cover vectors share, which searches show more than once."""
    rows = valid_corpus(covers).filter("title is not null")
    vectors = rows.groupBy("title", "image_embedding").count().groupBy("title").agg(F.count("*").alias("vectors")).filter("vectors > 1")
    editions = rows.groupBy("title").agg(F.count_distinct("key").alias("editions"))
    return vectors.join(editions, "title")
