"""Vector search against brute force, and word prediction on rows made up for the test."""

import math
import random

import numpy as np
import pyarrow as pa

from librarium.llm import pseudo_likelihood, queries, shingles, vector_search


def brute_search(rows, chosen, k=5):
    points = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in points if chosen(i)):
        scores = sorted((-int(points[q] @ v), i) for i, v in points.items() if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return out


def test_search_matches_brute_force(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables['sf0.01']}/embeddings.parquet").collect()]
    found = sorted(map(tuple, queries.nearest_vectors(spark, tables["sf0.01"]).collect()))
    assert found == brute_search(rows, lambda i: i % 50 == 0)


def test_search_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "RING", 16)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(300, 400)]
    rows += [(400, None), (401, [1.0, None, 1.0, 1.0]), (402, [math.nan, 1.0, 1.0, 1.0]), (403, [math.inf, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<float>")
    points = vector_search.whole_vectors(table)
    found = vector_search.search(points, points.filter("vec_id % 20 = 0"), n_pivots=8)
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, found.collect())) == brute_search(rows, lambda i: i % 20 == 0)
    assert vector_search.search(points.limit(0), points.limit(0)).count() == 0
    assert vector_search.search(points.filter("vec_id = 0"), points.filter("vec_id = 0")).count() == 0


def test_search_is_exact_for_large_components(spark):
    draw = random.Random(4)
    rows = [(i, [draw.uniform(-300_000, 300_000) for _ in range(64)]) for i in range(200)]
    points = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.search(points, points.filter("vec_id % 20 = 0"), n_pivots=8)
    assert sorted(map(tuple, found.collect())) == brute_search(rows, lambda i: i % 20 == 0)
    huge = spark.createDataFrame([(0, [1e30]), (1, [1e9]), (2, [-1e30])], "vec_id long, embedding array<double>")
    points = vector_search.whole_vectors(huge)
    scores = [(r.vec_id, r.score) for r in vector_search.search(points, points.filter("vec_id = 0")).orderBy("rank").collect()]
    assert scores == [(1, 2**63 - 1), (2, -(2**63))]


def test_ordered_text_scores_above_shuffled_text(spark):
    draw = random.Random(1)
    verse = "the cat sat on a mat and the dog ran to an old red barn".split()
    docs = []
    for i in range(400):
        start = draw.randrange(len(verse))
        words = (verse[start:] + verse[:start]) * 8
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    words = pseudo_likelihood.vocabulary(table)
    network = pseudo_likelihood.train(table, words, rounds=4, share=2)
    mixed = verse * 8
    draw.shuffle(mixed)
    odd = spark.createDataFrame([(0, " ".join(verse * 8), 1), (1, " ".join(mixed), 1), (2, None, 1), (3, "", 1), (4, "unseen words", 1), (4, "unseen words", 1)],
                                "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in pseudo_likelihood.score(odd, words, network).collect()}
    assert found[0].n_words == found[1].n_words == len(mixed)
    assert found[0].mean_log_likelihood > found[1].mean_log_likelihood + 1
    assert (found[2].log_likelihood, found[2].mean_log_likelihood, found[3].n_words) == (0, None, 0)
    assert found[4].log_likelihood < 0
    assert pseudo_likelihood.score(table.limit(0), words, network).count() == 0
    assert pseudo_likelihood.train(table.limit(0), pseudo_likelihood.vocabulary(table.limit(0))) is not None


def test_every_word_is_a_target_by_default(spark, monkeypatch):
    met = spark.sparkContext.accumulator(0)
    verse = "the cat sat on a mat and then dog ran to an old red barn door".split()
    table = spark.createDataFrame([(i, " ".join(verse * (1 + i % 300))) for i in range(300)], "doc_id long, text string")

    def step(network, run, rate):
        met.add(int((run[pseudo_likelihood.GAP : -pseudo_likelihood.GAP] < pseudo_likelihood.CLASSES).sum()))

    train_in_tasks = pseudo_likelihood._trained

    def counting(*args):
        own, pseudo_likelihood.Network.step = pseudo_likelihood.Network.step, step
        try:
            yield from train_in_tasks(*args)
        finally:
            pseudo_likelihood.Network.step = own

    monkeypatch.setattr(pseudo_likelihood, "_trained", counting)
    pseudo_likelihood.train(table, pseudo_likelihood.vocabulary(table))
    assert met.value == 16 * 300 * 301 // 2


def test_training_tells_words_by_their_neighbours():
    """Made-up text: of two equally frequent words, one always stands before the other's partner."""
    draw = np.random.default_rng(1)
    pairs = draw.integers(0, 2, 60_000)
    classes = np.stack([10 + pairs, 4000 + pairs], 1).ravel()
    run, places = pseudo_likelihood.spaced(classes, np.array([0, len(classes)]))
    network, size = pseudo_likelihood.Network(), pseudo_likelihood.STEP
    before = network.log_odds(run).mean()
    for at in range(0, len(run) - 4, size):
        network.step(run[at : at + size + 4], 0.5)
    assert network.log_odds(run)[places - 2].mean() > max(before, -0.4)  # each word by itself: -1.4


def test_words_of_a_class_score_by_their_own_counts(spark, monkeypatch):
    names = [f"w{i}" for i in range(20000)]
    hashes = next(shingles.word_hashes(pa.array([" ".join(names)])))[1]
    common, other, typo = [w for w, h in zip(names, hashes) if h % np.uint64(pseudo_likelihood.SHARED) == 5][:3]
    frequent = [f"f{i}" for i in range(pseudo_likelihood.FREQUENT)]
    table = spark.createDataFrame([(0, " ".join(frequent * 50)), (1, " ".join([common] * 40 + [other] * 8 + [typo]))], "doc_id long, text string")
    odd = spark.createDataFrame([(0, common), (1, other), (2, typo), (2, f"{other} {typo} {other}"), (3, None)], "doc_id long, text string")
    network = pseudo_likelihood.Network()
    found = []
    for known in (pseudo_likelihood.KNOWN, 0):  # counts held by the tasks, and joined
        monkeypatch.setattr(pseudo_likelihood, "KNOWN", known)
        words = pseudo_likelihood.vocabulary(table)
        found.append(sorted((r.doc_id, r.n_words, r.log_likelihood) for r in pseudo_likelihood.score(odd, words, network).collect()))
    assert np.allclose(found[0], found[1])
    score = {(d, n): s for d, n, s in found[0]}
    assert math.isclose(score[0, 1] - score[1, 1], math.log(40 / 8), rel_tol=1e-6)
    assert math.isclose(score[1, 1] - score[2, 1], math.log(8), rel_tol=1e-6)
    assert len(score) == 5 and score[3, 0] == 0


def test_probabilities_sum_to_one():
    network, classes = pseudo_likelihood.Network(), np.arange(pseudo_likelihood.CLASSES)
    runs = np.full((len(classes), 5), 7)
    runs[:, 2] = classes
    assert np.isclose(sum(np.exp(network.log_odds(run)[0]) for run in runs), 1, atol=1e-4)


def test_windows_end_with_their_text():
    network, blank = pseudo_likelihood.Network(), pseudo_likelihood.CLASSES
    run, places = pseudo_likelihood.spaced(np.array([3, 1, 2]), np.array([0, 2, 2, 3]))
    assert run.tolist() == [blank, blank, 3, 1, blank, blank, blank, blank, 2, blank, blank] and run[places].tolist() == [3, 1, 2]
    alone, _ = pseudo_likelihood.spaced(np.array([2]), np.array([0, 1]))
    assert np.isclose(network.log_odds(run)[places[2] - 2], network.log_odds(alone)[0])
