"""Exact search: the small hand-made set, and brute force on random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from librarium.operators import nearest

SMALL = [
    (1, "A", [1.0, 0.0]), (2, "A", [1.0, 0.0]), (3, "B", [10.0, 1.0]), (4, "C", [1.0, 1.0]),
    (5, "A", [0.0, 1.0]), (6, "D", [-1.0, 0.0]), (7, "E", [0.0, 0.0]),
]


def small_frames(spark):
    corpus = spark.createDataFrame(
        [(f"u{i}", t, v) for i, t, v in SMALL], "image_url string, title string, image_embedding array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, query_embedding array<float>")
    return corpus.withColumn("row", nearest.row_number_of("image_url", "title")), queries


def by_cosine(corpus, queries, k, offset=0):
    """URLs of each request in order, every title shown once."""
    return by_rank([nearest.ranked(nearest.titles_once(p), k, offset) for p in nearest.candidates(corpus, queries, nearest.COSINE, k + offset, once=True)])


def by_distance(corpus, queries, k):
    return by_rank([nearest.ranked(p, k) for p in nearest.candidates(corpus, queries, nearest.L2, k)])


def by_rank(parts):
    out = {}
    for r in sorted((r for part in parts for r in part.collect()), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["image_url"])
    return out


@pytest.mark.parametrize("partitions", [1, 3])
def test_small_set_cosine_and_l2(spark, partitions):
    corpus, queries = small_frames(spark)
    corpus = corpus.repartition(partitions)
    assert by_cosine(corpus, queries, 3) == {1: ["u1", "u3", "u4"]}
    assert by_cosine(corpus, queries, 3, 1) == {1: ["u3", "u4", "u5"]}
    assert by_distance(corpus, queries, 3) == {1: ["u1", "u2", "u4"]}


def test_small_set_pairs(spark):
    corpus, queries = small_frames(spark)
    pairs = {r["image_url"]: (r["cos_sim"], r["l2"]) for r in nearest.pairs(corpus, queries).collect()}
    assert pairs["u3"][0] == pytest.approx(0.995037, abs=1e-6) and pairs["u3"][1] == pytest.approx(82.0)
    assert pairs["u7"] == (0.0, 1.0) and pairs["u6"][0] == pytest.approx(-1.0)


def _brute(corpus_rows, query_rows, k, offset, metric):
    out = {}
    for qid, q in query_rows:
        q = np.asarray(q, dtype=np.float64)
        scored = []
        for url, title, v in corpus_rows:
            v = np.asarray(v, dtype=np.float64)
            if metric == "cos":
                d = np.linalg.norm(q) * np.linalg.norm(v)
                scored.append((-(q @ v / d if d > 0 else 0.0), url, title))
            else:
                scored.append((float(np.sum((q - v) ** 2)), url, title))
        scored.sort(key=lambda t: (round(t[0], 9), t[1], t[2] or ""))
        if metric == "cos":
            seen, kept = set(), []
            for s, url, title in scored:
                if (title, round(s, 9)) not in seen:
                    seen.add((title, round(s, 9)))
                    kept.append(url)
            out[qid] = kept[offset: offset + k]
        else:
            out[qid] = [u for _, u, _ in scored[:k]]
    return out


@pytest.mark.parametrize("batch,chunk_bytes,block", [(7, 1 << 26, 3), (64, 400, 1024), (10_000, 1 << 26, 1024)])
def test_matches_brute_force(spark, monkeypatch, batch, chunk_bytes, block):
    monkeypatch.setattr(nearest, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(nearest, "BLOCK", block)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng = np.random.default_rng(11)
    centers = rng.normal(size=(5, 16)) * 4
    corpus_rows = []
    for i in range(120):
        v = centers[i % 5] + rng.normal(size=16)
        corpus_rows.append((f"u{i:03d}", f"t{i % 40}", v.astype(np.float32).tolist()))
    corpus_rows += [(f"d{i:03d}", r[1], r[2]) for i, r in enumerate(corpus_rows[:30])]
    corpus_rows.append(("zero", "z", [0.0] * 16))
    query_rows = [(j, (centers[j % 5] + rng.normal(size=16)).astype(np.float32).tolist()) for j in range(9)]
    corpus = spark.createDataFrame(corpus_rows, "image_url string, title string, image_embedding array<float>")
    queries = spark.createDataFrame(query_rows, "query_id long, query_embedding array<float>")
    f32 = [(a, b, np.asarray(c, dtype=np.float32).tolist()) for a, b, c in corpus_rows]
    corpus = corpus.withColumn("row", nearest.row_number_of("image_url", "title"))
    assert by_cosine(corpus, queries, 5, 1) == _brute(f32, query_rows, 5, 1, "cos")
    assert by_distance(corpus, queries, 4) == _brute(f32, query_rows, 4, 0, "l2")
    pairs = nearest.pairs(corpus, queries)
    assert pairs.count() == len(corpus_rows) * len(query_rows)
    assert pairs.filter(F.col("l2") < 0).count() == 0
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_column_scores_match_search_scores(spark):
    from librarium.functions.vectors import cosine_similarity, l2_squared

    corpus, queries = small_frames(spark)
    pairs = corpus.crossJoin(queries).select(
        "image_url", cosine_similarity(F.col("image_embedding"), F.col("query_embedding")).alias("c"),
        l2_squared(F.col("image_embedding"), F.col("query_embedding")).alias("d"))
    got = {r["image_url"]: (r["c"], r["d"]) for r in pairs.collect()}
    blocks = {r["image_url"]: (r["cos_sim"], r["l2"]) for r in nearest.pairs(corpus, queries).collect()}
    for url, (c, d) in blocks.items():
        assert got[url][0] == pytest.approx(c, abs=1e-12) and got[url][1] == pytest.approx(d)


def test_many_copies_of_the_best_cover(spark):
    # 150 copies of one cover right next to the query, then 50 distinct covers further away.
    rng = np.random.default_rng(5)
    q = np.ones(8, dtype=np.float32)
    rows = [(f"c{i:03d}", "same", (q * 1.01).tolist()) for i in range(150)]
    rows += [(f"o{i:03d}", f"t{i}", (q + rng.normal(size=8)).astype(np.float32).tolist()) for i in range(50)]
    corpus = spark.createDataFrame(rows, "image_url string, title string, image_embedding array<float>")
    queries = spark.createDataFrame([(7, q.tolist())], "query_id long, query_embedding array<float>")
    want = _brute([(a, b, c) for a, b, c in rows], [(7, q.tolist())], 5, 1, "cos")[7]
    corpus = corpus.withColumn("row", nearest.row_number_of("image_url", "title"))
    for partitions in (1, 5):
        assert by_cosine(corpus.repartition(partitions), queries, 5, 1)[7] == want


def test_text_of_a_cover_with_several_descriptions(spark):
    """Of rows alike in URL, title and score, the least description shows, a missing one first."""
    from librarium.plans.search import similar_covers_of

    vector, other = [1.0] * 512, [1.0] * 511 + [9.0]
    rows = [("u1", "t", "b", vector), ("u1", "t", "a", vector), ("u0", "s", "z", other), ("u0", "s", None, other), ("u2", "t", "0", vector)]
    corpus = spark.createDataFrame(rows * 2, "image_url string, title string, description string, image_embedding array<float>")
    queries = spark.createDataFrame([(1, vector), (2, [1.0]), (3, None)], "query_id long, query_embedding array<float>")
    found = [tuple(r)[:5] for r in similar_covers_of(queries, corpus, 4).orderBy("rank").collect()]
    assert found == [(1, 1, "t", "a", "u1"), (1, 2, "s", None, "u0")]


def test_matrix_scores_do_not_depend_on_the_place():
    """Equal vectors score the same in any tile, as precisely as one pair at a time, and nothing is lost near zero distance."""
    rng = np.random.default_rng(3)
    V, Q = rng.normal(size=(67, 512)).astype(np.float32), rng.normal(size=(9, 512)).astype(np.float32)
    V[40], V[66], Q[8], V[5], V[6] = V[0], V[0], V[0], 0, V[0] * np.float32(1.00001)
    some = nearest.Parts(Q)
    score = lambda rows: [f(nearest.Parts(rows), some, nearest.products(nearest.Parts(rows), some)) for f in (nearest.cosines, nearest.distances)]
    (cosine, l2), wide = score(V), V.astype(np.float64)
    for alone, part in zip(score(V[:1]), (cosine, l2)):
        assert (part[[0, 40, 66]] == alone).all()
    norms = np.linalg.norm(wide, axis=1)[:, None] * np.linalg.norm(Q.astype(np.float64), axis=1)
    assert np.abs(cosine - wide @ Q.T.astype(np.float64) / np.where(norms > 0, norms, 1)).max() < 1e-14
    assert l2 == pytest.approx(((wide[:, None] - Q) ** 2).sum(2), rel=1e-11) and l2[0, 8] == 0 and (cosine[5] == 0).all()


@pytest.mark.parametrize("copies", [False, True])
def test_memory_of_a_task_stays_small(copies):
    """Many corpus rows, even copies of one cover, meet the requests tile by tile."""
    import tracemalloc

    rng = np.random.default_rng(4)
    V = rng.normal(size=(12_000, 32)).astype(np.float32)
    if copies:
        V[:11_000] = V[0]
    names = np.array([f"u{i:05d}" for i in range(len(V))], object)
    title = np.where(np.arange(len(V)) < 11_000, "same", names) if copies else names
    best = nearest.Best(1000, 15, True, ["image_url", "title"])
    tracemalloc.start()
    nearest.meet_requests(V, {"image_url": names, "title": title, "row": np.arange(len(V))}, V[-1000:], np.arange(1000), nearest.COSINE, best)
    found = sum(len(batch) for batch in best.batches(np.arange(1000), ["image_url", "title", "row"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 15_000 and peak < 200 << 20


@pytest.mark.parametrize("title_rows", [4096, 2])
def test_hits_with_equal_titles_and_scores_show_once(spark, monkeypatch, title_rows):
    from librarium.plans import search

    monkeypatch.setattr(search, "TITLE_ROWS", title_rows)
    monkeypatch.setattr(nearest, "ROWS", 3)
    axis = lambda i, x=1: [float(x) if j == i else 0.0 for j in range(512)]
    rows = [(f"u{n}", title, axis(i, x)) for n, (title, i, x) in enumerate(
        [("t", 0, 1), ("t", 1, 1), ("t", 2, 1), ("t", 0, 2), ("t", 0, 1), (None, 1, 1), (None, 2, 1), (None, 0, 1), ("s", 3, 1), ("s", 3, 1), ("r", 0, 1)])]
    covers = spark.createDataFrame(rows, "image_url string, title string, image_embedding array<float>")
    requests = spark.createDataFrame([(1, "text", axis(0)), (2, "image", axis(1)), (3, "text", None)], "query_id long, criterion string, query_embedding array<float>")
    found = search.distinct_hits(requests, covers)
    assert "Exchange hashpartitioning(query_id" not in found._jdf.queryExecution().toString()
    expected = sorted(map(str, search.dedupe_hits(search.score_pairs(requests, covers)).collect()))
    assert sorted(map(str, found.collect())) == expected and len(expected) == 12


def test_rows_with_equal_vectors_wait_only_as_often_as_wanted():
    """Of 900 covers with one vector, a request keeps the first three by URL and title."""
    V = np.ones((1000, 4), np.float32)
    V[900:] = np.arange(100)[:, None] + 5
    names = np.array([f"u{i:03d}" for i in range(1000)][::-1], object)
    names[0] = None
    best = nearest.Best(50, 3, False, ["image_url", "title"])
    nearest.meet_requests(V, {"image_url": names, "title": names}, np.ones((50, 4), np.float32), np.arange(50), nearest.L2, best)
    assert best.count == 150
    (found,) = best.batches(np.arange(50), ["image_url", "title"])
    assert found.column("image_url").to_pylist() == [None, "u100", "u101"] * 50
