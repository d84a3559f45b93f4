"""Repeated passages against a comparison of all word runs."""

import random
from collections import defaultdict

from librarium.llm import queries, repeats
from tests.llm import brute


def repeated_words(docs, width=50):
    """doc_id, word positions inside runs that another document has."""
    holders, words = defaultdict(set), {}
    for doc_id, text in docs:
        if doc_id is not None and text is not None:
            words[doc_id] = brute.ascii_lower(text).split()
            for i in range(len(words[doc_id]) - width + 1):
                holders[hash(tuple(words[doc_id][i : i + width]))].add(doc_id)
    out = {}
    for doc_id, found in words.items():
        hit = {j for i in range(len(found) - width + 1) if len(holders[hash(tuple(found[i : i + width]))]) > 1 for j in range(i, i + width)}
        if hit:
            out[doc_id] = hit
    return out


def covered(df):
    out = defaultdict(set)
    for r in df.collect():
        assert r.other != r.doc_id
        out[r.doc_id] |= set(range(r.start, r.stop))
    return dict(out)


def test_table_matches_plain_python(spark, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables['odd']}/documents.parquet").collect()]
    want, found = repeated_words(docs), covered(queries.repeated_passages(spark, tables["odd"]))
    assert found.keys() == want.keys()
    assert sum(len(found[d] ^ want[d]) for d in want) <= 0.001 * sum(map(len, want.values()))


def test_passages_at_the_threshold_and_odd_rows(spark):
    # Invented words; one passage of 50 words, one of 49, one that a document repeats, and one that only copies of a row have.
    random.seed(6)
    words = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    p, short, own = words(50), words(49), words(70)
    docs = [(1, words(30) + p + words(9)), (2, p), (3, words(80) + p), (4, words(20) + short + words(20)), (5, short), (6, own + words(5) + own),
            (7, words(60)), (8, own), (9, words(90))]
    docs = [(i, " ".join(w)) for i, w in docs] + [(9, "x"), (10, None), (11, ""), (None, " ".join(p)), (12, "same " * 300), (13, "same " * 90)]
    docs += [docs[6]] * 3
    found = covered(repeats.repeated_passages(spark.createDataFrame([(i, "t", t) for i, t in docs], "doc_id long, tag string, text string")))
    want = repeated_words(docs)
    assert found.keys() == want.keys() == {1, 2, 3, 6, 8, 12, 13}
    assert found == want
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_whose_end_stands_in_many_other_documents(spark):
    # Invented words; pairs share 55 words, the last 40 of which fifty other documents hold too.
    random.seed(9)
    words = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    docs = []
    for _ in range(12):
        passage = words(55)
        docs += [words(20) + passage + words(20) for _ in range(2)] + [words(30) + passage[-40:] + words(30) for _ in range(50)]
    random.shuffle(docs)
    docs = [(i, " ".join(w)) for i, w in enumerate(docs)]
    found, want = covered(repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))), repeated_words(docs)
    assert len(want) == 24 and found == want


def test_a_document_that_repeats_a_passage_over_several_partitions(spark):
    random.seed(10)  # invented words
    words = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    passage = words(60)
    docs = [(1, " ".join(w for _ in range(200) for w in passage + words(40))), (2, " ".join(passage))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = covered(repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == repeated_words(docs)
