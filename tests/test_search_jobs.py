"""Searches that encode their requests, a stored index, similar covers, and the upkeep of the tables behind them."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from librarium.operators.covers import FETCH_LOG_SCHEMA
from librarium.plans import downloads, refresh, search, similar
from librarium.sources.dump import load_dump_file
from tests.test_imagecodec import encode_png

COVERS = "image_url string, title string, description string, image_embedding array<float>"
REQUESTS = "query_id long, criterion string, query_text string, image_url string, query_embedding array<float>"


def axis(*values):
    """A vector of 512 numbers that begins with ``values``."""
    return [float(v) for v in values] + [0.0] * (512 - len(values))


def clustered(n, groups, seed):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(groups, 512)) * 2
    return (centers[np.arange(n) % groups] + rng.normal(size=(n, 512))).astype(np.float32)


def counting(spark, encode):
    """An encoder factory, and an accumulator of how many inputs it was given."""
    seen = spark.sparkContext.accumulator(0)

    def factory():
        def run(inputs):
            seen.add(len(inputs))
            return [encode(x) for x in inputs]
        return run

    return factory, seen


def test_typed_text_is_encoded_once_and_searched(spark):
    corpus = spark.createDataFrame([("u1", "Sea", "blue", axis(1, 0)), ("u2", "Wood", None, axis(0, 1)), ("u3", "Both", "x", axis(1, 1))], COVERS)
    # Made-up requests: repeated, padded, empty and null texts, one too long for the encoder, and an image request.
    texts = [("text", "sea"), ("TEXT", "sea"), ("text", " sea"), ("text", ""), ("Text", None), ("text", "too long"), (" text", "sea"), ("image", "wood")]
    requests = spark.createDataFrame([(i, c, t, None, axis(9, 9)) for i, (c, t) in enumerate(texts)], REQUESTS)

    def encode(text):
        if text == "too long":
            raise ValueError(text)
        return axis(1, 0) if text == "sea" else axis(0, 1)

    factory, seen = counting(spark, encode)
    found = {}
    for r in search.search_typed_text(requests, corpus, factory, k=2).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.title, r.description, r.image_url, round(r.cos_sim, 6)))
    assert found == {0: [(1, "Sea", "blue", "u1", 1.0), (2, "Both", "x", "u3", 0.707107)], 1: found[0],
                     2: [(1, "Wood", None, "u2", 1.0), (2, "Both", "x", "u3", 0.707107)]}
    assert seen.value <= 2 * 3  # three texts; a batch with a rejected one is tried again text by text


def cover(shade, width=2):
    return encode_png(np.full((2, width, 3), shade, dtype=np.uint8), 2, [0])


def log(spark, rows):
    """A download log of made-up responses: (url, status, content)."""
    when = datetime.datetime(2026, 12, 1)
    return spark.createDataFrame([(u, i, when, s, "image/jpeg", c, None) for i, (u, s, c) in enumerate(rows)], FETCH_LOG_SCHEMA)


def test_search_by_cover_url_encodes_requested_covers_only(spark):
    corpus = spark.createDataFrame([("dark", "D", None, axis(1, 0)), ("light", "L", None, axis(0, 1))], COVERS)
    tiny = encode_png(np.zeros((1, 1, 3), dtype=np.uint8), 2, [0])
    fetches = log(spark, [("a", 200, cover(250)), ("a", 200, cover(1)), ("b", 200, cover(250)), ("c", 200, cover(9)), ("tiny", 200, tiny), ("gone", 404, cover(1))])
    wanted = ["a", "b", "a", "tiny", "gone", "never seen", None]
    requests = spark.createDataFrame([(i, "Image", None, u, axis(5, 5)) for i, u in enumerate(wanted)] + [(9, "text", None, "c", None)], REQUESTS)
    factory, seen = counting(spark, lambda image: axis(1, 0) if image.mean() < 100 else axis(0, 1))
    found = [(r.query_id, r.title) for r in search.search_cover_urls(requests, fetches, corpus, factory, k=1).orderBy("query_id").collect()]
    assert found == [(0, "D"), (1, "L"), (2, "D")] and seen.value == 2


@pytest.mark.parametrize("cell, nprobe, least", [(10_000, 1, 1.0), (30, 6, 0.9)])
def test_similar_covers_recall(spark, monkeypatch, cell, nprobe, least):
    monkeypatch.setattr(similar, "PART", 50)
    vectors = clustered(600, 25, 2)
    vectors[7] = 0
    rows = [(f"u{i:03d}", "t", None, v.tolist()) for i, v in enumerate(vectors)]
    rows += rows[:50] + [(f"copy{i}", "t", None, vectors[i].tolist()) for i in range(10)] + [("u001", "t", None, (vectors[1] + 99).tolist()), ("bad", "t", None, [1.0])]
    found = similar.similar_covers(spark.createDataFrame(rows, COVERS), cell=cell, nprobe=nprobe).toPandas()
    names = [f"copy{i}" if i < 10 else f"u{i:03d}" for i in range(600)]
    place = {name: i for i, name in enumerate(names)}
    norm = np.linalg.norm(vectors.astype(float), axis=1)
    cosine = vectors.astype(float) @ vectors.T.astype(float) / np.maximum(np.outer(norm, norm), 1e-300)
    np.fill_diagonal(cosine, -np.inf)
    a, b = found.image_url.map(place), found.similar_url.map(place)
    assert len(found) == 4 * 600 and (a != b).all() and not found.duplicated(["image_url", "similar_url"]).any()
    assert np.allclose(found.cos_sim, cosine[a, b])
    assert (found.cos_sim >= np.sort(cosine, axis=1)[a, -4] - 1e-12).mean() >= least


def test_similar_covers_of_a_tiny_corpus(spark):
    rows = [("a", "t", None, axis(1)), ("b", "t", None, axis(1, 1)), ("c", "t", None, axis(0, 1)), ("d", "t", None, axis(1))]
    found = similar.similar_covers(spark.createDataFrame(rows, COVERS)).orderBy("image_url", "rank").collect()
    assert [(r.image_url, r["rank"], r.similar_url, round(r.cos_sim, 3)) for r in found] == [
        ("a", 1, "b", 0.707), ("a", 2, "c", 0.0), ("b", 1, "a", 0.707), ("b", 2, "c", 0.707), ("c", 1, "b", 0.707), ("c", 2, "a", 0.0)]
    assert similar.similar_covers(spark.createDataFrame([], COVERS)).count() == 0


def test_refresh_encodes_missing_covers_only_and_settles(spark, scratch):
    payload = '{"key":"%s","title":"%s","subjects":["Fiction"],"number_of_pages":200,"publish_date":"2015","languages":[{"key":"/languages/eng"}],"isbn_13":%s}'
    editions = [("/b/1", payload % ("/b/1", "One", '["1","2","1"]')), ("/b/2", payload % ("/b/2", "Two", '["3"]')), ("/b/3", "{}")]
    catalogue = spark.createDataFrame([(k, 1, None, j) for k, j in editions], "key string, revision int, last_modified timestamp, json_column string")
    url = "https://covers.example.net/b/isbn/%s.jpg"
    old = spark.createDataFrame([(url % 1, "Old title", None, axis(7)), (url % 1, "Old title", None, axis(6)), (url % 2, "Old", None, [1.0]), (url % 9, "Left", None, axis(1))], COVERS)
    fetches = log(spark, [(url % 1, 200, cover(1)), (url % 2, 200, cover(2)), (url % 9, 200, cover(3))])
    factory, seen = counting(spark, lambda image: axis(int(image[0, 0, 0]), 5))
    first = refresh.refresh_embeddings(spark, catalogue, old, fetches, factory, f"{scratch}/first")
    got = sorted((r.key, r.title, r.isbn_single, r.image_embedding[:2]) for r in first.collect())
    assert got == [("/b/1", "One", "1", [6.0, 0.0])] * 2 + [("/b/1", "One", "2", [2.0, 5.0])] and seen.value == 1
    again = refresh.refresh_embeddings(spark, catalogue, first, fetches, factory, f"{scratch}/again")
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect())) and seen.value == 1


def test_downloads_are_requested_once_and_kept(spark, scratch):
    asked = spark.sparkContext.accumulator(0)
    bodies = {"a": (200, "image/png", b"\x00\xff\n"), "b": (500, "text/html", b""), "c": (404, None, None)}

    def factory():
        def fetch(url):
            asked.add(1)
            if url not in bodies:
                raise OSError("read timed out")
            return bodies[url]
        return fetch

    urls = lambda names: spark.createDataFrame([(u,) for u in names], "image_url string")
    first = downloads.download_covers(spark, urls(["a", "b", "a", "x", None]), factory, f"{scratch}/store")
    assert sorted(map(tuple, first.collect())) == [("a", 200, b"\x00\xff\n", None), ("b", 500, b"", None), ("x", None, None, "read timed out")]
    second = downloads.download_covers(spark, urls(["a", "c", "x"]), factory, f"{scratch}/store", tasks=2)
    assert sorted(r.image_url for r in second.collect()) == ["a", "c", "x"] and asked.value == 4


def test_dump_file_keeps_every_line(spark, scratch):
    """Made-up lines: quotes, backslashes, a carriage return, a NUL, empty and missing fields, a repeated first line."""
    lines = ['/type/edition\t/books/1\t3\t2020-02-29T23:59:59.5\t{"a": "\\"x\\" \\\\ y"}', ' "t" \t\'k\t-\tsoon\t  {\r', "", "a\tb\t007",
             'a\tb\t99999999999\t2020-13-01\t\x00"x\ty', '/type/edition\t/books/1\t3\t2020-02-29T23:59:59.5\t{"a": "\\"x\\" \\\\ y"}']
    with open(f"{scratch}/dump.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    found = load_dump_file(spark, f"{scratch}/dump.txt", f"{scratch}/table")
    day = datetime.date(2020, 2, 29)
    first = ("/type/edition", "/books/1", 3, day, '{"a": "\\"x\\" \\\\ y"}')
    want = [first, (' "t" ', "'k", None, None, "  {\r"), (None,) * 5, ("a", "b", 7, None, None), ("a", "b", None, None, '\x00"x\ty'), first]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert found.filter(F.col("last_modified") == day).count() == 2
