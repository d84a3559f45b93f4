"""Finding passages that repeat across documents with a sparse suffix array.

Only suffixes that start at minimisers are kept: words where the hash of the
next few words is the least around.  Equal passages choose equal minimisers, so
their suffixes end up side by side when sorted; neighbours are then
compared to the right and to the left.

Where a seed occurs more than twice, the nearest suffix need not be the one
that also agrees to the left.  There, all runs of words of a passage's
least length are looked up too.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from librarium.llm.shingles import U, mix, runs, wide_runs, word_hashes
from librarium.llm.storage import broadcast_if_small, stored
from librarium.session import materialize

#: Words hashed to choose minimisers, and hashes among which the least is chosen.
GRAM, AROUND = 8, 32
SUFFIX = "seed long, rest binary, before binary, doc_id long, tag long, at int"
SPAN = "doc_id long, tag long, start int, stop int, other long, edge binary"
SPANS = ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType()).add("other", LongType()))


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least of some ``AROUND`` neighbouring ones; repeated least hashes all count."""
    grams = runs(hashes, GRAM)
    if len(grams) < AROUND:
        return np.empty(0, np.int64)
    least, step = grams, 1
    while step < AROUND:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    most, step = np.r_[np.zeros(AROUND - 1, U), least, np.zeros(AROUND - 1, U)], 1
    while step < AROUND:
        most, step = np.maximum(most[:-step], most[step:]), 2 * step
    return np.flatnonzero(most == grams)


def _seeds(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(len(at), U)
    for i in range(width):
        out = mix(out * U(31) + hashes[at + i])
    return out


def _documents(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, word hashes and usable minimisers of every document long enough for a passage."""
    width = min_words - AROUND + 1
    for first, hashes, bounds in word_hashes(batch.column("text")):
        for i in np.flatnonzero(np.diff(bounds) >= min_words):
            words = hashes[bounds[i] : bounds[i + 1]]
            at = minimisers(words)
            yield first + int(i), words, at[at + width <= len(words)]


def _seeded(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    width = min_words - AROUND + 1
    for batch in batches:
        parts = [(np.full(len(at), row), _seeds(words, at, width), at) for row, words, at in _documents(batch, min_words)]
        row, seed, at = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, int), np.empty(0, U), np.empty(0, int))
        taken = pa.array(row.astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), batch.column("doc_id").take(taken), batch.column("tag").take(taken),
                                          pa.array(at.astype(np.int32))], ["seed", "doc_id", "tag", "at"])


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The wanted suffixes with the words around them, 16 bits each."""
    width, reach = min_words - AROUND + 1, AROUND - 1
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32())
    for batch in batches:
        wanted, ids, tags = batch.column("wanted"), batch.column("doc_id"), batch.column("tag")
        rows = []
        for row, words, _ in _documents(batch, min_words):
            at = np.array(wanted[row].as_py(), np.int64)
            at = at[at + width <= len(words)]
            short = (words >> U(48)).astype(">u2")
            back = short[::-1]
            for seed, i in zip(_seeds(words, at, width).view(np.int64).tolist(), at.tolist()):
                start = len(words) - i
                rows.append((seed, short[i + width : i + width + reach].tobytes(), back[start : start + reach].tobytes(),
                             ids[row].as_py(), tags[row].as_py(), i))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                         ["seed", "rest", "before", "doc_id", "tag", "at"])


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs of ``min_words`` words that may hold one of the seeds at ``often``, with their first word's position."""
    for batch in batches:
        often = batch.column("often")
        rows, hashes, starts = [np.empty(0, np.int64)], [np.empty(0, U)], [np.empty(0, np.int32)]
        for row, words, _ in _documents(batch, min_words):
            near = np.zeros(len(words) + 1, np.int32)
            at = np.array(often[row].as_py(), np.int64)
            np.add.at(near, np.maximum(at - AROUND + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            every = wide_runs(words, min_words)
            found = np.flatnonzero(np.cumsum(near)[: len(every)])
            rows.append(np.full(len(found), row))
            hashes.append(every[found])
            starts.append(found.astype(np.int32))
        taken = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), batch.column("doc_id").take(taken),
                                          batch.column("tag").take(taken), pa.array(np.concatenate(starts))], ["window", "doc_id", "tag", "start"])


def _around(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The wanted suffixes, and after them the windows, with their first word in ``at``: all that is needed of the texts."""
    for batch in batches:
        for found in _suffixes(iter([batch]), min_words):
            yield found.append_column("window", pa.nulls(len(found), pa.int64()))
        for found in _windows(iter([batch]), min_words):
            none = [pa.nulls(len(found), kind) for kind in (pa.int64(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, *map(found.column, ("doc_id", "tag", "start", "window"))],
                                             ["seed", "rest", "before", "doc_id", "tag", "at", "window"])


def _common(a: bytes, b: bytes) -> int:
    """Words that two strings of 16-bit words have in common from the start."""
    n = min(len(a), len(b)) // 2
    if a[: 2 * n] == b[: 2 * n]:
        return n
    return int((np.frombuffer(a, np.uint16, n) != np.frombuffer(b, np.uint16, n)).argmax())


def compare_neighbours(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Spans ``(doc_id, tag, start, stop, other)`` from sorted suffixes.

    A suffix is compared with the nearest one of another document on either
    side.  Suffixes of one document wait for the next other document together.
    """
    width = min_words - AROUND + 1
    waiting, other = [], None
    for row in rows:
        if waiting and row[0] != waiting[-1][0]:
            waiting, other = [], None
        turned = bool(waiting) and waiting[-1][3] != row[3]
        if turned:
            other = waiting[-1]
        for near in (waiting if turned else [other] if other else []):
            left, right = _common(row[2], near[2]), width + _common(row[1], near[1])
            if left + right >= min_words:
                yield (row[3], row[4], row[5] - left, row[5] + right, near[3])
                yield (near[3], near[4], near[5] - left, near[5] + right, row[3])
        waiting = [row] if turned or not waiting else [*waiting, row]


def _compared(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Compares the suffixes of a partition, and passes on its first and last, whose neighbours lie in other partitions."""
    ends: list[tuple] = []
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())

    def stream():
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                ends[1:] = [row] if ends else []
                if not ends:
                    ends.append(row)
                yield row

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                          ["doc_id", "tag", "start", "stop", "other", "edge"])

    held = []
    for span in compare_neighbours(stream(), min_words):
        held.append((*span, None))
        if len(held) >= 50_000:
            yield packed(held)
            held = []
    yield packed(held + [(None, None, None, None, None, pickle.dumps(row)) for row in ends])


def _merge(spans: pd.Series) -> pd.Series:
    """Overlapping spans become one, with the least other document of each."""
    out = []
    for each in spans:
        merged: list[list] = []
        for s in sorted(each, key=lambda s: (s["start"], s["stop"])):
            if merged and s["start"] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], s["stop"])
                merged[-1][2] = min(merged[-1][2], s["other"])
            else:
                merged.append([s["start"], s["stop"], s["other"]])
        out.append([{"start": a, "stop": b, "other": c} for a, b, c in merged])
    return pd.Series(out, dtype=object)


def _joined(min_words: int):
    """Runs of ``min_words`` words that overlap or touch become one span, with the least other document of each."""
    def spans(starts: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for start, other in zip(starts, others):
            order = np.argsort(start, kind="stable")
            start, other = np.asarray(start)[order], np.asarray(other)[order]
            first = np.flatnonzero(np.r_[True, np.diff(start) > min_words])
            last = np.r_[first[1:], len(start)] - 1
            out.append([{"start": a, "stop": b, "other": c} for a, b, c in zip(
                start[first].tolist(), (start[last] + min_words).tolist(), np.minimum.reduceat(other, first).tolist())])
        return pd.Series(out, dtype=object)

    return F.pandas_udf(spans, SPANS)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, tag, start, stop, other``: word spans that occur in another document too.

    A span is made of runs of at least ``min_words`` words that both documents
    have, A-Z lower-cased and white space aside; it reaches from word ``start`` to before
    ``stop``, and ``other`` is one document that shares part of it.  Documents without such
    runs, null texts and rows without ``doc_id`` give no rows; rows with the same
    ``doc_id`` count as one document.

    Suffixes are range-partitioned by their words, so a passage that a large
    share of the documents has spreads over many tasks.
    """
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("tag"))
    seeds = materialize(texts.mapInArrow(lambda b: _seeded(b, min_words), "seed long, doc_id long, tag long, at int"))
    twice = materialize(seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).filter("a < b").select("seed", (F.col("n") > 2).alias("many")))
    wanted = materialize(seeds.join(twice, "seed").groupBy("doc_id", "tag").agg(
        F.collect_set("at").alias("wanted"), F.collect_set(F.when(F.col("many"), F.col("at"))).alias("often")))
    # The texts move once; both searches go on from what is stored here.
    around = stored(texts.join(wanted, ["doc_id", "tag"]).select("text", "wanted", "often", "doc_id", "tag").mapInArrow(
        lambda b: _around(b, min_words), f"{SUFFIX}, window long"))
    suffixes = around.filter("window is null").drop("window")
    order = ["seed", "rest", "doc_id", "at"]
    found = materialize(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _compared(b, min_words), SPAN))
    # Two suffixes a partition at most.
    ends = [pickle.loads(r.edge) for r in found.filter("edge is not null").select("edge").collect()]
    ends.sort(key=lambda r: (r[0], r[1], r[3], r[5]))
    late = docs.sparkSession.createDataFrame(list(compare_neighbours(iter(ends), min_words)),
                                             "doc_id long, tag long, start int, stop int, other long")
    windows = around.filter("window is not null").select("window", "doc_id", "tag", F.col("at").alias("start"))
    shared = stored(windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b"))
    held = windows.join(broadcast_if_small(shared), "window").groupBy("doc_id", "tag").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.when(F.col("a") == F.col("doc_id"), F.col("b")).otherwise(F.col("a"))).alias("others"))
    whole = held.select("doc_id", "tag", F.inline(_joined(min_words)("starts", "others")))
    spans = found.filter("edge is null").drop("edge").union(late).union(whole).distinct()
    return spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "stop", "other")).alias("spans")).select(
        "doc_id", "tag", F.inline(F.pandas_udf(_merge, SPANS)("spans")))
