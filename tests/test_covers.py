"""Cover jobs: failure reasons, embeddings, a stopped and resumed run, and the text encoder job."""

import os

import numpy as np
from pyspark.sql import functions as F

from librarium.operators import covers as cv
from librarium.operators.embedding import embed_texts
from librarium.plans import covers, curation, jobs
from librarium.plans.resume import resume_cover_embeddings
from tests.encoders import mean_colour_factory, word_count_factory


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failures_and_real_covers_partition_the_needed_urls(spark, tables):
    folder = tables["odd"]
    work = covers.cover_work_list(curation.recent_fiction(jobs.table(spark, folder, "edition_dump")))
    fetches = jobs.table(spark, folder, "cover_fetches")
    needed = {r[0] for r in covers.cover_url_list(work).select("image_url").collect()}
    failed = {r["image_url"]: r["reason"] for r in covers.cover_fetch_errors(work, fetches).collect()}
    real = {r["url"] for r in jobs.placeholder_covers(spark, folder).collect()}
    assert set(failed) | (real & needed) == needed and not (set(failed) & real)
    retry = {r["image_url"] for r in covers.refetch_candidates(work, fetches).collect()}
    assert retry <= set(failed)


def test_embeddings_do_not_depend_on_batch_size(spark, tables):
    folder = tables["sf0.01"]
    a = jobs.embed_cover_images(spark, folder, mean_colour_factory, batch_size=1)
    b = jobs.embed_cover_images(spark, folder, mean_colour_factory, batch_size=1000)
    assert _rows(a) == _rows(b) and a.count() == jobs.placeholder_covers(spark, folder).count()


def test_resumed_run_equals_uninterrupted_run(spark, tables, scratch):
    folder = tables["odd"]
    curated = curation.recent_fiction(jobs.table(spark, folder, "edition_dump"))
    fetches = jobs.table(spark, folder, "cover_fetches")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "final")
    calls = 0
    while not resume_cover_embeddings(spark, curated, fetches, mean_colour_factory, state, out, buckets=3,
                                      max_rounds=1):
        calls += 1
    assert calls >= 3
    whole = covers.cover_embeddings(curated, fetches, mean_colour_factory)
    assert _rows(spark.read.parquet(out)) == _rows(whole)
    stored = spark.read.parquet(os.path.join(state, "bodies"))
    assert stored.count() == stored.select("url").distinct().count()


def test_embedding_files_hold_the_table_and_the_failures(spark, tables, scratch):
    root = os.path.join(scratch, "run")
    back = jobs.cover_embedding_files(spark, tables["odd"], mean_colour_factory, root)
    whole = jobs.cover_embeddings(spark, tables["odd"], mean_colour_factory)
    assert back.columns == whole.columns and _rows(back) == _rows(whole) != []
    failures = spark.read.parquet(f"{root}/failures")
    assert _rows(failures) == _rows(jobs.cover_fetch_errors(spark, tables["odd"])) != []


def test_text_encoder_nulls_and_failures(spark):
    # Search texts made up for the test.
    df = spark.createDataFrame(
        [(1, "a cozy mystery"), (2, ""), (3, None), (4, " ".join(["word"] * 11)), (5, "  padded  ")],
        "query_id long, query_text string")
    got = {r["query_id"]: r["embedding"] for r in embed_texts(df, word_count_factory, batch_size=2).collect()}
    assert got[1] == [3.0, 14.0] and got[2] is None and got[3] is None and got[4] is None
    assert got[5] == [1.0, 10.0]


def test_latest_fetch_is_one_row_per_url(spark, tables):
    fetches = jobs.table(spark, tables["odd"], "cover_fetches")
    latest = cv.latest_fetches(fetches)
    assert latest.count() == fetches.select("url").distinct().count()
    assert latest.filter(F.col("ok") & (F.col("status") != 200)).count() == 0


class Tiled:
    """512 values: the mean colour repeated, a stand-in with the collection's vector length."""

    def __call__(self, images):
        return [np.resize(img.reshape(-1, 3).mean(axis=0).astype(np.float32), 512) for img in images]


def tiled_factory():
    return Tiled()


def test_dump_to_collection_stages_and_limits(spark, tables, scratch):
    from librarium.plans.corpus import build_search_corpus

    folder = tables["sf0.01"]
    dump, fetches = jobs.table(spark, folder, "edition_dump"), jobs.table(spark, folder, "cover_fetches")
    loaded = build_search_corpus(spark, dump, fetches, tiled_factory, os.path.join(scratch, "a"), shards=4)
    embedded = covers.cover_embeddings(curation.recent_fiction(dump), fetches, tiled_factory)
    expected = embedded.filter(F.col("title").isNotNull() & (F.octet_length("title") <= 500)).count()
    assert loaded.count() == expected > 0
    assert loaded.select("id").distinct().count() == expected
    for stage in ("staged", "embeddings", "failures", "collection", "rejected"):
        assert os.path.isdir(os.path.join(scratch, "a", stage))
    short = build_search_corpus(spark, dump, fetches, mean_colour_factory, os.path.join(scratch, "b"), shards=4)
    assert short.count() == 0


def test_salted_join_equals_plain_join(spark):
    from librarium.operators.joins import salted_join

    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)], "id int, k string")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(7)], "key2 string, v double")
    counts = big.groupBy(F.col("k").alias("key")).agg(F.count("*").alias("n"))
    salted = salted_join(big, small, "k", "key2", counts, hot_rows=50, salts=8, order_cols=("id",))
    plain = big.join(small, big["k"] == small["key2"])
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.collect())


class DictFetcher:
    """Serves bodies from a dictionary; unknown URLs raise, like a transport error."""

    # URLs and bodies made up for the test.
    bodies = {"u/a.jpg": (200, "image/gif", b"GIF89a-made-up-body"), "u/b.jpg": (404, "text/html", b"<html>no</html>")}

    def __call__(self, url):
        if url not in self.bodies:
            raise TimeoutError("read timed out")
        return self.bodies[url]


def dict_fetcher_factory():
    return DictFetcher()


def test_fetch_covers_once_per_url_and_records_errors(spark):
    from librarium.operators.covers import fetch_covers

    urls = spark.createDataFrame([("u/a.jpg",), ("u/a.jpg",), ("u/b.jpg",), ("u/c.jpg",), (None,)], "image_url string")
    log = {r["url"]: r for r in fetch_covers(urls, dict_fetcher_factory, tasks=2).collect()}
    assert set(log) == {"u/a.jpg", "u/b.jpg", "u/c.jpg"}
    assert log["u/a.jpg"]["status"] == 200 and log["u/b.jpg"]["status"] == 404
    assert log["u/c.jpg"]["status"] is None and "timed out" in log["u/c.jpg"]["error"]


def test_cover_size_profile_matches_decoding_each_body(spark, tables):
    from collections import Counter

    from librarium.operators.imagecodec import decode_image

    folder = tables["odd"]
    latest = [r for r in cv.latest_fetches(jobs.table(spark, folder, "cover_fetches")).collect() if r["ok"]]
    expected = Counter()
    for r in latest:
        try:
            w, h, _ = decode_image(r["content"])
            expected[(w, h)] += 1
        except ValueError:
            expected[(None, None)] += 1
    got = {(r["width"], r["height"]): r["covers"] for r in jobs.cover_size_profile(spark, folder).collect()}
    assert got == dict(expected)


def test_only_needed_downloads_are_compared(spark, tables):
    folder = tables["odd"]
    work = covers.cover_work_list(curation.recent_fiction(jobs.table(spark, folder, "edition_dump")))
    fetches = jobs.table(spark, folder, "cover_fetches")
    needed, latest = covers.needed_fetches(work, fetches)
    every = cv.latest_fetches(fetches).join(needed.withColumnRenamed("image_url", "url"), "url", "left_semi")
    assert _rows(latest) == _rows(every) and latest.count() > 0


class PngFetcher:
    """Serves a 2x3 PNG, a 1x1 PNG and an error page, all made up for the test."""

    def __init__(self):
        from tests.test_imagecodec import encode_png

        self.bodies = {
            "u/real.png": (200, "image/png", encode_png(np.full((3, 2, 3), 60, dtype=np.uint8), 2, [0])),
            "u/tiny.png": (200, "image/png", encode_png(np.zeros((1, 1, 3), dtype=np.uint8), 2, [0])),
            "u/error": (404, "text/html", b"<html>missing</html>"),
        }

    def __call__(self, url):
        return self.bodies[url]


def png_fetcher_factory():
    return PngFetcher()


def test_sql_functions(spark):
    covers.register_functions(spark, fetcher_factory=png_fetcher_factory, encoder_factory=mean_colour_factory)
    rows = spark.sql(
        "SELECT u, get_image_embedding(u) AS e, get_image_url('123') AS url FROM VALUES "
        "('u/real.png'), ('u/tiny.png'), ('u/error'), ('u/unknown'), (NULL) AS t(u)").collect()
    got = {r["u"]: r["e"] for r in rows}
    assert got["u/real.png"] == [60.0, 60.0, 60.0, 2.0, 3.0]
    assert got["u/tiny.png"] == [] and got["u/error"] == [] and got["u/unknown"] == [] and got[None] == []
    assert rows[0]["url"] == "https://covers.example.net/b/isbn/123.jpg"
