"""Nearest covers of a set of requests, in one scan of the corpus for each chunk of requests.

A chunk of request vectors (16 MB at most) is sent to every task.  The task
reads its part of the corpus once and keeps the best rows of each request over
all of it; only those leave it.  The corpus is never shuffled.  Long text stays
out of the scan: hits carry a number for their row, and :func:`with_text` looks
up the text of final hits alone.

With an index, each request also has the cells to look into, and meets only
the rows filed there.

Requests and rows meet in tiles of fixed size, so a task's memory does not grow
with the corpus.  A matrix product picks candidates with a margin.  They are
scored again row by row in double precision, so equal vectors always get equal
scores.
"""

from __future__ import annotations

import itertools
import math
import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COSINE, L2 = "cosine", "l2"
CHUNK_BYTES = 16 << 20
#: Requests, and rows of the corpus, that are scored at once.
BLOCK = 1024
ROWS = 1024
#: Requests whose scores a cover carries in one list.
PAIR_BLOCK = 256
#: Scores of one title that a task compares at once, and tasks that divide the requests for a title with very many covers.
SCORES, SHARES = 1 << 20, 16
#: Pairs scored again at once.
PAIRS = 1 << 10
#: Candidates that wait until the best rows are chosen anew.
WAITING = 1 << 17
MARGIN = 1e-9


def row_number_of(*columns: str) -> Column:
    """A number that tells apart rows with different values in ``columns``."""
    return F.xxhash64(*[F.struct(c) for c in columns])


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, none null, as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _scores(V: np.ndarray, Q: np.ndarray, metric: str) -> np.ndarray:
    """The exact score of each pair ``V[i], Q[i]``; the higher the nearer."""
    out = np.empty(len(V))
    for i in range(0, len(V), PAIRS):
        v, q = V[i : i + PAIRS].astype(np.float64), Q[i : i + PAIRS].astype(np.float64)
        if metric == L2:
            out[i : i + PAIRS] = -((v - q) ** 2).sum(1)
        else:
            norms = np.sqrt((v * v).sum(1)) * np.sqrt((q * q).sum(1))
            out[i : i + PAIRS] = np.where(norms > 0, (v * q).sum(1) / np.where(norms > 0, norms, 1), 0)
    return out


def _approximate(V: np.ndarray, Q: np.ndarray, metric: str) -> tuple[np.ndarray, float]:
    """Scores by a matrix product, one row for each of ``Q``, and how far they may be off."""
    V, Q = V.astype(np.float64), Q.astype(np.float64)
    v, q = (V * V).sum(1), (Q * Q).sum(1)
    if metric == L2:
        return 2 * (Q @ V.T) - q[:, None] - v, MARGIN * max(1.0, v.max() + q.max())
    unit = lambda X, square: X / np.sqrt(np.where(square > 0, square, 1))[:, None]
    return unit(Q, q) @ unit(V, v).T, MARGIN


class Parts:
    """Vectors as whole numbers, so that a matrix product of them is exact.

    Each vector is ``(high + low / step) * unit``, with a power of two as unit.
    Sums of their products stay below 2**53, so they do not depend on the order
    of adding, and equal vectors always get equal scores.
    """

    def __init__(self, V: np.ndarray):
        self.vectors = V
        bits = (53 - math.ceil(math.log2(max(2, V.shape[1])))) // 2
        exponent = np.frexp(np.abs(V).max(1, initial=0))[1].astype(np.int64) - bits
        scaled = np.ldexp(V.astype(np.float64), -exponent[:, None])
        self.step, self.unit, self.high = 2.0**bits, np.ldexp(1.0, exponent), np.rint(scaled)
        self.low = np.rint((scaled - self.high) * self.step)
        sums = [(a * b).sum(1) for a, b in ((self.high, self.high), (self.high, self.low), (self.low, self.low))]
        self.square = (sums[0] + 2 * sums[1] / self.step + sums[2] / self.step**2) * self.unit * self.unit


def products(V: Parts, Q: Parts) -> np.ndarray:
    """The product of every row of ``V`` and every row of ``Q``."""
    dot = V.high @ Q.low.T
    dot += V.low @ Q.high.T
    dot += V.low @ Q.low.T / V.step
    dot /= V.step
    dot += V.high @ Q.high.T
    dot *= V.unit[:, None]
    dot *= Q.unit
    return dot


def cosines(V: Parts, Q: Parts, dot: np.ndarray) -> np.ndarray:
    norms = np.sqrt(V.square)[:, None] * np.sqrt(Q.square)
    return np.divide(dot, norms, out=np.zeros_like(dot), where=norms != 0)


def distances(V: Parts, Q: Parts, dot: np.ndarray) -> np.ndarray:
    """Squared distances."""
    squares = V.square[:, None] + Q.square
    l2 = squares - 2 * dot
    # The difference of large numbers is not precise for vectors that are nearly equal.
    v, q = np.nonzero(~(l2 > 1e-3 * squares))
    for i in range(0, len(v), PAIRS):
        at = v[i : i + PAIRS], q[i : i + PAIRS]
        l2[at] = 0.0 - _scores(V.vectors[at[0]], Q.vectors[at[1]], L2)
    return l2


class Best:
    """The best rows of each request so far: ``want`` of them, or of different ``(title, score)`` when titles show once."""

    def __init__(self, requests: int, want: int, once: bool, tie: Sequence[str]):
        self.want, self.once, self.tie = want, once, list(tie)
        self.least = np.full(requests, -np.inf)  # a row below it is no hit any more
        self.blocks: dict[int, pd.DataFrame] = {}
        self.waiting: list[dict[str, np.ndarray]] = []
        self.count = 0

    def add(self, found: dict[str, np.ndarray]) -> None:
        """Takes candidates: equally long columns, among them ``request`` and ``score``."""
        self.waiting.append(found)
        self.count += len(found["request"])
        if self.count >= WAITING:
            self._choose()

    def _choose(self) -> None:
        if not self.waiting:
            return
        new = pd.DataFrame({name: np.concatenate([found[name] for found in self.waiting]) for name in self.waiting[0]})
        self.waiting, self.count = [], 0
        new = new[new["score"].to_numpy() >= self.least[new["request"].to_numpy()]]
        for block, rows in new.groupby(new["request"].to_numpy() // BLOCK):
            known = self.blocks.get(block)
            self.blocks[block] = self._best_of(rows if known is None else pd.concat([known, rows], ignore_index=True))

    def _best_of(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["request", "score", *self.tie], ascending=[True, False] + [True] * len(self.tie), na_position="first")
        if self.once:
            same = ["request", "title", "score"]
            first = rows.drop_duplicates(same)[[*same, "image_url"]].rename(columns={"image_url": "first"})
            # Rows of one cover that differ in their text alone all stay; the text decides later.
            rows = rows.drop_duplicates([*same, "image_url", "row"]).merge(first, on=same, how="left")
            rows = rows[rows["image_url"] == rows["first"]].drop(columns="first")
            place = (~rows.duplicated(same)).groupby(rows["request"]).cumsum()
        else:
            place = rows.groupby("request").cumcount() + 1
        last = rows[place == self.want].drop_duplicates("request")
        self.least[last["request"].to_numpy()] = last["score"].to_numpy()
        return rows[place <= self.want]

    def batches(self, ids: np.ndarray, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
        """The best rows, with the ``query_id`` of their request from ``ids``."""
        self._choose()
        for rows in self.blocks.values():
            found = rows.assign(query_id=ids[rows["request"].to_numpy()])
            yield pa.RecordBatch.from_pandas(found[["query_id", *columns, "score"]], preserve_index=False)


def meet_requests(V: np.ndarray, rows: dict[str, np.ndarray], Q: np.ndarray, chosen: np.ndarray, metric: str, best: Best) -> None:
    """Meets corpus rows with the requests ``chosen``."""
    for first in range(0, len(V), ROWS):
        tile, part = V[first : first + ROWS], {name: column[first : first + ROWS] for name, column in rows.items()}
        title = None
        if best.once:
            # Rows with the same title and vector always score the same, so those of the least URL stand for them.
            same = [pd.factorize(part["title"])[0], pd.factorize(np.array([v.tobytes() for v in tile], object))[0]]
            url = pd.Series(pd.factorize(part["image_url"], sort=True)[0])
            stay = (url == url.groupby(same).transform("min")).to_numpy()
            tile, part, title = tile[stay], {name: column[stay] for name, column in part.items()}, same[0][stay]
        else:
            # Rows with the same vector always score the same, so no request needs more than the first ``want`` of them.
            same = pd.factorize(np.array([v.tobytes() for v in tile], object))[0]
            if same.max() + 1 < len(tile):
                order = pd.DataFrame({name: part[name] for name in best.tie}).sort_values(best.tie, na_position="first").index.to_numpy()
                stay = np.sort(order[(pd.Series(same[order]).groupby(same[order]).cumcount() < best.want).to_numpy()])
                tile, part = tile[stay], {name: column[stay] for name, column in part.items()}
        for start in range(0, len(chosen), BLOCK):
            _meet_tile(tile, part, title, Q, chosen[start : start + BLOCK], metric, best)


def _meet_tile(V, rows, title, Q, block, metric: str, best: Best) -> None:
    near, margin = _approximate(V, Q[block], metric)
    # More rows than wanted, since some may show the same title and score.
    enough = 2 * best.want if best.once else best.want
    while len(block):
        every = enough >= len(V)
        limit = np.full(len(block), -np.inf) if every else np.partition(near, -enough, axis=1)[:, -enough]
        request, row = np.nonzero(near >= (np.maximum(limit, best.least[block]) - 2 * margin)[:, None])
        score = np.empty(len(row))
        for i in range(0, len(row), PAIRS):
            score[i : i + PAIRS] = _scores(V[row[i : i + PAIRS]], Q[block[request[i : i + PAIRS]]], metric)
        done = np.ones(len(block), bool)
        if best.once and not every:
            sure = score >= limit[request] - margin
            shown = pd.DataFrame({"request": request[sure], "title": title[row[sure]], "score": score[sure]}).drop_duplicates()
            # With so many repeats that titles are missing, rows below the limit count too.
            done = (np.bincount(shown["request"], minlength=len(block)) >= best.want) | (limit <= best.least[block])
        take = done[request]
        if take.any():
            best.add({name: column[row[take]] for name, column in rows.items()} | {"request": block[request[take]], "score": score[take]})
        near, block, enough = near[~done], block[~done], 4 * enough


def _chunks(requests: DataFrame) -> Iterator[pa.Table]:
    """The requests, a bounded number at a time; their vectors and cell numbers fill ``CHUNK_BYTES`` at most."""
    numbers = sum(F.size(name) for name in ("query_embedding", "cells") if name in requests.columns)
    size = requests.agg(F.count("*").alias("n"), F.max(numbers).alias("numbers")).first()
    chunks = math.ceil(size.n * (size.numbers or 0) * 4 / CHUNK_BYTES)
    for i in range(chunks):
        part = requests.filter(F.pmod(F.xxhash64("query_id"), F.lit(chunks)) == i).toArrow()
        if len(part):
            yield part


def candidates(corpus: DataFrame, requests: DataFrame, metric: str, want: int, once: bool = False,
               tie: Sequence[str] = ("image_url", "title"), carry: Sequence[str] = ("image_url", "title", "row"),
               in_cells: bool = False) -> list[DataFrame]:
    """For each chunk of ``requests``, every task's best ``want`` rows: ``query_id``, ``carry`` and ``score``.

    ``requests`` has ``query_id, query_embedding``, and with ``in_cells`` the numbers ``cells`` to look into;
    ``corpus`` has ``image_embedding``, ``carry`` and then ``cell_id``.  Vectors are whole and
    of one length.  ``score`` is the cosine, or the squared distance below zero.
    With ``once``, rows that show the same title and score count as the one with the least URL.
    """
    fields = {f.name: f.dataType.simpleString() for f in corpus.schema.fields}
    schema = ", ".join(["query_id long", *[f"{c} {fields[c]}" for c in carry], "score double"])
    context, out = corpus.sparkSession.sparkContext, []
    for part in _chunks(requests):
        ids = part.column("query_id").to_numpy()
        cells: dict = {}
        if in_cells:
            lists = part.column("cells").combine_chunks()
            cell, request = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy().astype(np.int32)
            order = np.argsort(cell, kind="stable")
            names, starts = np.unique(cell[order], return_index=True)
            cells = dict(zip(names.tolist(), np.split(request[order], starts[1:])))
        sent = context.broadcast((ids, matrix(part.column("query_embedding").combine_chunks()), cells))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, Q, cells = sent.value
            best = Best(len(ids), want, once, tie)
            for batch in batches:
                if not len(batch):
                    continue
                V = matrix(batch.column("image_embedding"))
                rows = {name: batch.column(name).to_pandas().to_numpy() for name in carry}
                if not in_cells:
                    meet_requests(V, rows, Q, np.arange(len(ids)), metric, best)
                    continue
                of = batch.column("cell_id").to_numpy()
                order = np.argsort(of, kind="stable")
                for inside in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
                    cell = of[inside[0]]
                    if cell in cells:
                        meet_requests(V[inside], {name: column[inside] for name, column in rows.items()}, Q, cells[cell], metric, best)
            yield from best.batches(ids, carry)

        columns = dict.fromkeys(["image_embedding", *carry, *(["cell_id"] if in_cells else [])])
        out.append(corpus.select(*columns).mapInArrow(run, schema))
    return out


def ranked(found: DataFrame, k: int, offset: int = 0, tie: Sequence[str] = ("image_url", "title")) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` of each request by score, numbered from 1 in ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), *[F.col(c).asc_nulls_first() for c in tie])
    rows = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank").between(offset + 1, offset + k))
    return rows.withColumn("rank", F.col("rank") - offset)


def titles_once(found: DataFrame) -> DataFrame:
    """One row for each title and score of a request, with the least URL; ``rows`` numbers that cover's rows."""
    same = found.groupBy("query_id", "title", "score").agg(
        F.min("image_url").alias("image_url"), F.collect_set(F.struct("image_url", "row")).alias("all"))
    return same.withColumn("rows", F.filter("all", lambda x: x["image_url"] == F.col("image_url"))["row"]).drop("all")


def with_text(hits: DataFrame, corpus: DataFrame, text: str = "description") -> DataFrame:
    """Final ``hits`` of a chunk (with ``rows``) and their ``text``, read in a second, narrow scan; of several texts the least.

    The hits are sent to all tasks: there are as many as the chunk has requests, times ``k``.
    """
    one = hits.withColumn("row", F.explode("rows")).drop("rows")
    texts = corpus.select("row", F.struct(text).alias("text"))
    return texts.join(F.broadcast(one), "row").groupBy(*[c for c in one.columns if c != "row"]).agg(
        F.min("text").alias("text")).withColumn(text, F.col("text")[text]).drop("text")


def union(parts: list[DataFrame], corpus: DataFrame, columns: str) -> DataFrame:
    """The chunks' results together; an empty table with ``columns`` if there are none."""
    if not parts:
        return corpus.sparkSession.createDataFrame([], columns)
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _unpacked(rows: DataFrame) -> DataFrame:
    """One row for each of a cover's ``scores``."""
    return rows.select("image_url", "title", F.inline("scores"))


def pairs(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, image_url, title, cos_sim, l2`` of every request and corpus row.

    A task gives each cover once for a block of requests, with a list of scores.
    """
    columns, out = "query_id long, image_url string, title string, cos_sim double, l2 double", []
    for part in _chunks(requests):
        sent = corpus.sparkSession.sparkContext.broadcast(
            (part.column("query_id").to_numpy(), matrix(part.column("query_embedding").combine_chunks())))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, Q = sent.value
            for rows in (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS)):
                V = Parts(matrix(rows.column("image_embedding")))
                for start in range(0, len(ids), PAIR_BLOCK):
                    block = ids[start : start + PAIR_BLOCK]
                    some = Parts(Q[start : start + PAIR_BLOCK])
                    dot = products(V, some)
                    scores = pa.StructArray.from_arrays(
                        [np.tile(block, len(rows)), cosines(V, some, dot).ravel(), distances(V, some, dot).ravel()], ["query_id", "cos_sim", "l2"])
                    lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(block), scores)
                    yield pa.RecordBatch.from_arrays([rows.column("image_url"), rows.column("title"), lists], ["image_url", "title", "scores"])

        scored = corpus.select("image_url", "title", "image_embedding").mapInArrow(
            run, "image_url string, title string, scores array<struct<query_id: long, cos_sim: double, l2: double>>")
        out.append(_unpacked(scored).select("query_id", "image_url", "title", "cos_sim", "l2"))
    return union(out, corpus, columns)


def _whole_titles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by title, some at a time without dividing a title, and where each title starts."""
    waiting: list[pa.RecordBatch] = []
    for part in (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS)):
        waiting.append(part)
        rows = pa.Table.from_batches(waiting).combine_chunks()
        starts = _title_starts(rows)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
            waiting = rows.slice(starts[-1]).to_batches()
    if waiting:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        yield rows, _title_starts(rows)


def _title_starts(rows: pa.Table) -> np.ndarray:
    title = rows.column("title").to_pandas().to_numpy()
    return np.append(0, np.flatnonzero(title[1:] != title[:-1]) + 1)


def first_of_equal(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which ``scores`` no earlier row of the same title has in that column."""
    first = np.ones(scores.shape, bool)
    for start, end in zip(starts, [*starts[1:], len(scores)]):
        if end - start > 1:
            order = np.argsort(scores[start:end], axis=0, kind="stable")
            ordered = np.take_along_axis(scores[start:end], order, axis=0)
            same = (ordered[1:] == ordered[:-1]) | (np.isnan(ordered[1:]) & np.isnan(ordered[:-1]))
            np.put_along_axis(first[start:end], order[1:], ~same, axis=0)
    return first


def _in_lists(rows: pa.Table, ids: np.ndarray, cosine: np.ndarray, first: np.ndarray) -> list[pa.RecordBatch]:
    """``rows`` with their ``first`` scores for the requests ``ids`` in a list."""
    scores = pa.StructArray.from_arrays([ids[np.nonzero(first)[1]], cosine[first]], ["query_id", "cos_sim"])
    lists = pa.ListArray.from_arrays(np.append(0, first.sum(1).cumsum()).astype(np.int32), scores)
    return pa.table({"image_url": rows.column("image_url"), "title": rows.column("title"), "scores": lists}).to_batches()


def _compare_titles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, Q: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct scores of rows sorted by title, several titles at a time."""
    for rows, starts in _whole_titles(batches):
        V = Parts(matrix(rows.column("image_embedding").combine_chunks()))
        for start in range(0, len(ids), PAIR_BLOCK):
            some = Parts(Q[start : start + PAIR_BLOCK])
            cosine = cosines(V, some, products(V, some))
            yield from _in_lists(rows, ids[start : start + PAIR_BLOCK], cosine, first_of_equal(cosine, starts))


def _compare_large_titles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, Q: np.ndarray) -> Iterator[pa.RecordBatch]:
    """As :func:`_compare_titles`, one title at a time; its vectors wait in a temporary file, and the more there are, the fewer requests they meet at once."""
    parts = (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))
    pieces = (rows.slice(start, end - start) for rows in parts for starts in [_title_starts(rows)] for start, end in zip(starts, [*starts[1:], len(rows)]))
    for _, same in itertools.groupby(pieces, lambda rows: rows.column("title")[0].as_py()):
        with tempfile.TemporaryFile() as file:
            names = []
            for rows in same:
                vectors = matrix(rows.column("image_embedding"))
                file.write(np.ascontiguousarray(vectors))
                names.append(rows.select(["image_url", "title"]))
            file.flush()
            covers = pa.Table.from_batches(names)
            V = np.memmap(file, vectors.dtype, "r", shape=(len(covers), vectors.shape[1]))
            block = max(1, SCORES // len(V))
            for start in range(0, len(ids), block):
                some = Parts(Q[start : start + block])
                tiles = (Parts(V[i : i + ROWS]) for i in range(0, len(V), ROWS))
                cosine = np.concatenate([cosines(tile, some, products(tile, some)) for tile in tiles])
                yield from _in_lists(covers, ids[start : start + block], cosine, first_of_equal(cosine, np.array([0])))


def distinct_pairs(corpus: DataFrame, requests: DataFrame, tasks: int, large: bool = False) -> DataFrame:
    """``query_id, image_url, title, cos_sim``; of covers with the same title and score for a request, the one with the least URL.

    The covers are gathered by title before they are scored, so pairs are never
    shuffled.  A task holds all covers of one title at once.  When titles are
    ``large``, it keeps their vectors on disk, and ``SHARES`` tasks divide the
    requests.
    """
    columns, out = "query_id long, image_url string, title string, cos_sim double", []
    sorted_rows = corpus.select("image_url", "title", "image_embedding").repartition(tasks, "title").sortWithinPartitions("title", "image_url")
    compare, shares = (_compare_large_titles, SHARES) if large else (_compare_titles, 1)
    for part in _chunks(requests):
        sent = corpus.sparkSession.sparkContext.broadcast(
            (part.column("query_id").to_numpy(), matrix(part.column("query_embedding").combine_chunks())))
        for share in range(shares):

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                ids, Q = sent.value
                yield from compare(batches, ids[share::shares], Q[share::shares])

            scored = sorted_rows.mapInArrow(run, "image_url string, title string, scores array<struct<query_id: long, cos_sim: double>>")
            out.append(_unpacked(scored).select("query_id", "image_url", "title", "cos_sim"))
    return union(out, corpus, columns)
