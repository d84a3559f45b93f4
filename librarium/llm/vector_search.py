"""Exact nearest neighbours by inner product through distances to pivots.

Every vector gets one more component that gives all of them the same length;
then the largest inner product is the smallest distance.  Vectors are filed
under their nearest pivot and sorted by their distance to it, in rings.  By the
triangle inequality a ring can hold nothing nearer to a query than the gap
between the query's own distance to the pivot and the ring's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from librarium.session import materialize

RING = 1024
#: Queries that travel to all tasks at once.
CHUNK = 20_000
#: Distances are rounded; this much is granted so that no ring is passed over wrongly.
SLACK = 1e-6


class Pivots:
    """Pivot vectors, and the common squared length of the lengthened vectors."""

    def __init__(self, vectors: np.ndarray, length: float):
        self.vectors, self.length = vectors.astype(np.float64), length
        self.extra = np.sqrt(np.maximum(length - (vectors**2).sum(1), 0))

    def from_rows(self, rows: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.length - (rows**2).sum(1), 0))
        inner = rows @ self.vectors.T + extra[:, None] * self.extra
        return np.sqrt(np.maximum(2 * self.length - 2 * inner, 0))

    def from_queries(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + self.length - 2 * rows @ self.vectors.T, 0))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    lists = column.to_pylist()
    if all(len(x) == dims for x in lists):
        return np.array(lists, np.int64).reshape(-1, dims)
    return np.array([x + [0] * (dims - len(x)) for x in lists], np.int64).reshape(-1, dims)


def _filed(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        away = pivots.from_rows(_matrix(batch.column("vector"), pivots.vectors.shape[1]).astype(np.float64))
        near = away.argmin(1) if len(away) else np.empty(0, int)
        yield pa.RecordBatch.from_arrays(
            [pa.array(near, pa.int32()), pa.array(away[np.arange(len(near)), near], pa.float64()), *map(batch.column, ("vec_id", "vector"))],
            ["pivot", "away", "vec_id", "vector"])


def _rings(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """Packs sorted vectors of one pivot into rings."""
    for batch in batches:
        pivot, away = batch.column("pivot").to_numpy(), batch.column("away").to_numpy()
        ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), dims)
        cuts = np.r_[0, np.flatnonzero(np.diff(pivot)) + 1, len(pivot)]
        parts = [(i, min(i + RING, b)) for a, b in zip(cuts[:-1], cuts[1:]) for i in range(a, b, RING)]
        columns = list(zip(*[(int(pivot[i]), float(away[i]), float(away[j - 1]), ids[i:j].tobytes(), rows[i:j].tobytes())
                             for i, j in parts])) or [()] * 5
        kinds = (pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["pivot", "low", "high", "ids", "rows"])


def _whole(scores: np.ndarray) -> np.ndarray:
    """The scores as 64-bit integers; one beyond their range becomes the last of it."""
    ends = np.iinfo(np.int64)
    out = np.clip(scores, -(2.0**62), 2.0**62).astype(np.int64)
    large = np.abs(scores) > 2.0**62
    out[large] = [max(ends.min, min(ends.max, int(x))) for x in scores[large]]
    return out


def _best(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, pivots: Pivots, k: int,
          home: bool) -> Iterator[pa.RecordBatch]:
    """The task's best ``k`` vectors of every query among its rings.

    ``home`` looks only into the ring that the query itself would be filed in,
    which gives a score to beat; otherwise a ring is skipped when it cannot reach ``floor``
    or the ``k``-th score found so far.
    """
    # No sum of products exceeds the greatest squared length: up to there these numbers are exact.
    kind = np.float64 if pivots.length < 2**52 else np.longdouble
    away = pivots.from_queries(queries.astype(np.float64))
    length = (queries.astype(np.float64) ** 2).sum(1) + pivots.length
    queries, floor = queries.astype(kind), floor.astype(kind)
    scores, found = np.full((len(queries), k), -np.inf, kind), np.full((len(queries), k), np.iinfo(np.int64).max)
    for ring in (r for batch in batches for r in batch.to_pylist()):
        gap = np.maximum(np.maximum(away[:, ring["pivot"]] - ring["high"], ring["low"] - away[:, ring["pivot"]]), 0)
        if home:
            asked = np.flatnonzero((away.argmin(1) == ring["pivot"]) & (gap <= ring["high"] - ring["low"]))
        else:
            asked = np.flatnonzero((length - gap**2) / 2 * (1 + SLACK) + 1 >= floor)
        if not len(asked):
            continue
        ids, rows = np.frombuffer(ring["ids"], np.int64), np.frombuffer(ring["rows"], np.int64).reshape(-1, queries.shape[1]).astype(kind)
        for part in np.array_split(asked, len(asked) // 1024 + 1):
            inner = queries[part] @ rows.T
            inner[query_ids[part, None] == ids] = -np.inf
            every = np.concatenate([scores[part], inner], 1)
            names = np.concatenate([found[part], np.broadcast_to(ids, inner.shape)], 1)
            order = np.lexsort((names, -every), axis=1)[:, :k]
            scores[part], found[part] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
            floor[part] = np.maximum(floor[part], scores[part, -1])
    keep = np.isfinite(scores) & (scores >= floor[:, None])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(query_ids, keep.sum(1))), pa.array(found[keep]), pa.array(_whole(scores[keep]))],
        ["query_id", "vec_id", "score"])


def search(points: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other points.

    Both tables have ``vec_id`` and ``vector``, whole numbers; shorter vectors count as filled up with zeros.
    ``vec_id`` is unique, and a query is never matched with its own.  Ties go to the smaller ``vec_id``.
    Scores are exact as long as they fit 64 bits; beyond, they stop at the largest or smallest number.
    """
    spark = points.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length, dims = points.agg(F.max(square), F.max(F.size("vector"))).first()
    schema = "query_id long, vec_id long, score long"
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = points.orderBy(F.xxhash64("vec_id")).limit(n_pivots).select("vector").toArrow().column(0)
    pivots = Pivots(_matrix(chosen, dims), float(length))
    order = ["pivot", "away", "vec_id"]
    filed = points.select("vec_id", "vector").mapInArrow(
        lambda b: _filed(b, pivots), "pivot int, away double, vec_id long, vector array<long>")
    rings = materialize(filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _rings(b, dims), "pivot int, low double, high double, ids binary, rows binary"))
    chunks = -(-queries.count() // CHUNK)
    results = []
    for chunk in range(chunks):
        # A stated number of queries at a time; all rings are scanned for each chunk, and no vector is shuffled.
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).select("vec_id", "vector").toArrow()
        ids, rows = asked.column(0).to_numpy(), _matrix(asked.column(1), dims)
        sent = spark.sparkContext.broadcast((ids, rows))
        none = np.full(len(ids), -np.inf)
        first = rings.mapInArrow(lambda b, s=sent, f=none: _best(b, *s.value, f, pivots, k, True), schema)
        beat = first.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list("score"), False), k, 1).alias("s")).filter("size(s) > 0")
        beat = {r.query_id: r.s[0] for r in beat.collect()}  # at most one number for each query of the chunk
        floor = np.nextafter(np.array([beat.get(int(i), -np.inf) for i in ids], float), -np.inf)
        results.append(materialize(rings.mapInArrow(lambda b, s=sent, f=floor: _best(b, *s.value, f, pivots, k, False), schema)))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: every component x as floor(scale * x).

    Rows without ``vec_id`` and vectors that are null or hold a null or
    non-finite component are left out.  Of several vectors with one ``vec_id`` the greatest stays.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return materialize(embeddings.filter(usable).groupBy("vec_id").agg(F.max(whole).alias("vector")))
