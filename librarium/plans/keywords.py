"""Finding recent fiction by the words of its title and description."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.functions.payload import parse_json_object
from librarium.operators import nearest as near
from librarium.plans.books import recent_books
from librarium.plans.search import request_mode
from librarium.session import stored

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Requests that travel to all tasks at once.
CHUNK = 8192
#: Books whose words are unpacked at once.
BOOKS = 512
#: How soon repeats of a word stop counting, and how much a long text is marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters, marks and digits in a text, lower-cased one by one."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def _best_books(requests: list[tuple[int, list[str]]], weights: dict[str, float], mean: float, k: int):
    """Scores each book for all requests, and keeps the task's best ``k`` of each."""
    asking = defaultdict(list)
    for i, (_, words) in enumerate(requests):
        for word in words:
            asking[word].append(i)
    asking = {word: np.array(which) for word, which in asking.items() if word in weights}
    ids = np.array([query_id for query_id, _ in requests], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = near.Best(len(ids), k, False, ["key"])
        for part in (batch.slice(i, BOOKS) for batch in batches for i in range(0, len(batch), BOOKS)):
            for key, words in zip(part.column("key").to_pylist(), part.column("words").to_pylist()):
                shared = [(word, n) for word, n in Counter(words).items() if word in asking]
                if not shared:
                    continue
                norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) / mean)
                which, place = np.unique(np.concatenate([asking[word] for word, _ in shared]), return_inverse=True)
                parts = [np.full(len(asking[word]), weights[word] * (SATURATION + 1) * n / (n + norm)) for word, n in shared]
                score = np.round(np.bincount(place, np.concatenate(parts)), 6)
                good = score >= best.least[which]
                if good.any():
                    best.add({"request": which[good], "key": np.full(good.sum(), key, object), "score": score[good]})
        yield from best.batches(ids, ["key"])

    return run


def keyword_search(requests: DataFrame, current: DataFrame, k: int = 15) -> DataFrame:
    """``query_id, rank, key, title, score``: the ``k`` recent fiction records that fit each text request's words best.

    Rare words weigh more, repeats less and less, and long texts are marked
    down.  A request's order, punctuation and repeated words do not matter.
    Records that share no word with it are no hits; equal scores go to the least key.
    The records are scanned once for each chunk of requests, and only each task's best leave it.
    """
    described = F.coalesce(parse_json_object(F.col("description"), plain_values=False)["value"], F.col("description"))
    text = F.concat_ws(" ", "title", described)
    books = stored(recent_books(current).select(F.col("record").alias("key"), "title", words_of(text).alias("words")))
    asked = stored(requests.filter(request_mode() == "text").select("query_id", F.array_distinct(words_of(F.col("query_text"))).alias("words")).filter("size(words) > 0"))
    total, mean = books.agg(F.count("*"), F.avg(F.size("words"))).first()
    counts = books.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    chunks, parts = -(-asked.count() // CHUNK), []
    for i in range(chunks if mean else 0):
        part = stored(asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(chunks)) == i))
        wanted = part.select(F.explode("words").alias("word")).distinct()
        weights = {r.word: float(np.log1p((total - r["count"] + 0.5) / (r["count"] + 0.5))) for r in counts.join(wanted, "word", "left_semi").collect()}
        run = _best_books([(r.query_id, r.words) for r in part.collect()], weights, mean, k)
        found = books.select("key", "words").mapInArrow(run, "query_id long, key string, score double")
        hits = F.broadcast(near.ranked(found, k, tie=["key"]))  # a chunk's requests times k
        parts.append(books.select("key", "title").join(hits, "key").select("query_id", "rank", "key", "title", "score"))
    return near.union(parts, books, "query_id long, rank int, key string, title string, score double")
