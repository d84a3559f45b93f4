"""Near copies against a comparison of every two documents."""

import random

import numpy as np
import pyarrow as pa

from librarium.llm import near_copies, queries, shingles
from tests.llm import brute


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_table_matches_plain_python(spark, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables['odd']}/documents.parquet").collect()]
    assert rows(queries.near_copies(spark, tables["odd"])) == sorted(brute.components(docs), key=str)


def test_edited_copies_and_odd_rows(spark):
    # Invented words; copies of one text with a growing number of changed words, so that many pairs lie near the threshold.
    random.seed(4)
    words = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    docs = [(1, None), (2, ""), (3, " \n"), (4, "one Two"), (5, "ONE\ttwo "), (6, "one"), (6, "one"), (7, "a b c d e"), (8, "a b c d e f")]
    for size in (12, 40, 160):
        base = words(size)
        for edits in range(40):
            text = list(base)
            for _ in range(edits * size // 400):
                text[random.randrange(size)] = words(1)[0]
            docs.append((len(docs) + 100, " ".join(text)))
    found = near_copies.near_copies(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(found) == sorted(brute.components(docs), key=str)
    table = spark.createDataFrame([(i, "x", t) for i, t in docs], "doc_id long, node string, text string")
    kept = near_copies.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute.components(docs)})
    assert near_copies.near_copies(table.limit(0)).count() == 0


def test_texts_that_share_an_id_or_have_none_are_told_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]  # made up for the test
    docs = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, ""), (1, texts[2]), (5, texts[2] + " more"), (5, texts[3]), (5, texts[3]), (6, texts[0])]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(kept) == sorted([(None, texts[1]), (None, ""), (1, texts[2]), (5, texts[3]), (6, texts[0])], key=str)


def test_tree_rules_out_no_similar_pair():
    random_numbers = np.random.default_rng(2)
    counts = random_numbers.poisson(2, (200, near_copies.GROUPS))
    counts[50:100] *= 90  # long texts, with groups beyond what a byte counts
    counts[100:] = np.maximum(counts[:100] - (random_numbers.random((100, near_copies.GROUPS)) < 0.1), 0)
    n, label = counts.sum(1), np.arange(200)
    a, b = near_copies.tree_pairs(n, n, np.minimum(counts, 255).astype(np.uint8), label, 75)
    every = {(i, j) for i in range(200) for j in range(i) if np.minimum(counts[i], counts[j]).sum() * 175 >= 75 * (n[i] + n[j])}
    found = {(max(p), min(p)) for p in zip(a.tolist(), b.tolist())}
    assert found >= every and len(every) >= 100
    assert {p for p in found if counts[list(p)].max() < 256} == {p for p in every if counts[list(p)].max() < 256}
    same = np.repeat([0, 1], 100)
    a, b = near_copies.tree_pairs(n, n, np.minimum(counts, 255).astype(np.uint8), same, 75)
    assert {(max(p), min(p)) for p in zip(a.tolist(), b.tolist())} == {p for p in found if same[p[0]] != same[p[1]]}


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    texts = pa.array(["A b\tc", None, "", "long " * 50 + "x" * 400 + " tail A", "a B c"])
    whole = [h[a:b].tolist() for _, h, bounds in shingles.word_hashes(texts) for a, b in zip(bounds[:-1], bounds[1:])]
    monkeypatch.setattr(shingles, "PIECE", 64)
    cut = [h[a:b].tolist() for _, h, bounds in shingles.word_hashes(texts) for a, b in zip(bounds[:-1], bounds[1:])]
    assert cut == whole and whole[0] == whole[4] and [len(w) for w in whole] == [3, 0, 0, 53, 3]
