"""The covers most like each cover of the corpus.

Comparing every cover with every other would cost the square of the corpus.
So covers are filed under cells of similar ones, and each cover meets only those in
the cells nearest to it.  Cells are compared in parts of bounded size, each in its own task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.operators import ivf
from librarium.operators import nearest as near
from librarium.plans.search import valid_corpus
from librarium.session import stored

#: Covers in a cell, about, and at most in one part of a cell.
CELL, PART = 1024, 2048
#: Covers for each cell that the cells are trained on.
SAMPLE = 64
FOUND = pa.schema([("query_id", pa.int64()), ("other", pa.int64()), ("similar_url", pa.string()), ("score", pa.float64())])


def distinct_covers(covers: DataFrame) -> DataFrame:
    """``id, image_url, image_embedding``: one row per different vector, under the least of its URLs.

    A URL with several vectors has the smallest, compared element by element.
    """
    by_url = valid_corpus(covers).groupBy("image_url").agg(F.min("image_embedding").alias("image_embedding"))
    named = by_url.groupBy("image_embedding").agg(F.min("image_url").alias("image_url"))
    return named.select(F.monotonically_increasing_id().alias("id"), "image_url", "image_embedding")


def _with_unit(covers: DataFrame) -> DataFrame:
    """``covers`` with ``unit``: the vector at length 1, so that near by distance means near by angle."""
    norm = F.sqrt(F.aggregate("image_embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = F.transform("image_embedding", lambda x: (x / F.col("norm")).cast("float"))
    return covers.withColumn("norm", norm).withColumn("unit", F.when(F.col("norm") > 0, unit).otherwise(F.col("image_embedding"))).drop("norm")


def _nearest_of(k: int):
    def run(asking: pa.Table, filed: pa.Table) -> pa.Table:
        best = near.Best(len(asking), k + 1, False, ["similar_url"])
        if len(asking) and len(filed):
            rows = {name: filed.column(name).to_pandas().to_numpy() for name in ("other", "similar_url")}
            near.meet_requests(near.matrix(filed.column("image_embedding").combine_chunks()), rows,
                               near.matrix(asking.column("vector").combine_chunks()), np.arange(len(asking)), near.COSINE, best)
        found = pa.Table.from_batches(best.batches(asking.column("id").to_numpy(), ["other", "similar_url"]), FOUND)
        return found.filter(pc.not_equal(found["query_id"], found["other"])).select(["query_id", "similar_url", "score"]).rename_columns(["id", "similar_url", "score"])

    return run


def similar_covers(covers: DataFrame, k: int = 4, cell: int = CELL, nprobe: int = 12, seed: int = 0) -> DataFrame:
    """``image_url, rank, similar_url, cos_sim``: the ``k`` other covers most similar to each by cosine.

    URLs with equal vectors are one cover, named by the least.  Up to one
    cell of covers the result is exact; beyond that a neighbour is missed if
    it lies outside the ``nprobe`` cells nearest to the cover.  Covers that find fewer than ``k``
    there are compared with all others, so only a tiny corpus gives fewer.
    """
    named = stored(distinct_covers(covers))
    total = named.count()
    units = stored(_with_unit(named))
    nlist = min(max(1, total // cell), ivf.MAX_BROADCAST_CELLS)
    sample = units if total <= nlist * SAMPLE else units.orderBy(F.xxhash64("id", F.lit(seed))).limit(nlist * SAMPLE)
    C = ivf.train_matrix(sample.select("unit"), nlist, seed, tol=0.02, vec_col="unit")
    placed = stored(ivf.with_cells(units, C, nprobe, "unit").drop("unit"))

    filed = placed.select(F.col("cells")[0].alias("cell"), F.col("id").alias("other"), F.col("image_url").alias("similar_url"), "image_embedding")
    asking = placed.select(F.explode("cells").alias("near"), "id", F.col("image_embedding").alias("vector"))
    size = lambda rows, cell, name: rows.groupBy(F.col(cell).alias("of")).agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    sizes = stored(size(filed, "cell", "parts").join(size(asking, "near", "groups"), "of"))  # a row for each cell
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    share = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    filed = filed.join(F.broadcast(sizes), F.col("cell") == F.col("of")).select(
        "cell", share("other", "parts").alias("part"), spread("groups").alias("group"), "other", "similar_url", "image_embedding")
    asking = asking.join(F.broadcast(sizes), F.col("near") == F.col("of")).select(
        "near", spread("parts").alias("its_part"), share("id", "groups").alias("its_group"), "id", "vector")
    found = stored(asking.groupBy("near", "its_part", "its_group").cogroup(filed.groupBy("cell", "part", "group")).applyInArrow(
        _nearest_of(k), "id long, similar_url string, score double"))

    alone = named.join(found.groupBy("id").count().filter(F.col("count") >= min(k, total - 1)), "id", "left_anti")
    everywhere = near.candidates(named.select(F.col("image_url").alias("similar_url"), "image_embedding", F.col("id").alias("other")),
                                 stored(alone.select(F.col("id").alias("query_id"), F.col("image_embedding").alias("query_embedding"))),
                                 near.COSINE, k + 1, tie=["similar_url"], carry=("other", "similar_url"))
    for part in everywhere:
        found = found.union(part.filter("query_id != other").select("query_id", "similar_url", "score")).distinct()
    ranked = near.ranked(found.withColumnRenamed("id", "query_id"), k, tie=["similar_url"])
    return ranked.join(named.select(F.col("id").alias("query_id"), "image_url"), "query_id").select(
        "image_url", "rank", "similar_url", F.col("score").alias("cos_sim"))
