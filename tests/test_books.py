"""Books, their covers and ISBNs, what deltas change, and search quality, on a few made-up records."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from librarium.plans import books, keywords, quality, refresh
from tests.test_search_jobs import COVERS, axis, counting, cover, log

CURRENT = "key string, revision int, last_modified timestamp_ntz, json_column string"
URL = "https://covers.example.net/b/isbn/%s.jpg"


def payload(**fields):
    usual = {"title": "A", "subjects": ["Fiction"], "number_of_pages": 200, "publish_date": "2015", "languages": [{"key": "/languages/eng"}]}
    return json.dumps(usual | fields)


def current(spark, records):
    return spark.createDataFrame([(key, 1, None, text) for key, text in records], CURRENT)


@pytest.fixture(scope="module")
def shelf(spark):
    """Two works in four editions, one edition of its own, one too old; and the downloads of their covers."""
    records = current(spark, [
        ("/b/1", payload(title="Old", works=[{"key": "/w/1"}], publish_date="2012", isbn_13=["1"], isbn_10=["2"])),
        ("/b/2", payload(title=None, works=["x", {"key": "/w/1"}], publish_date="2016", isbn_10=["", "3", "4"])),
        ("/b/3", payload(title="Also new", works=[{"key": "/w/1"}, {"key": "/w/2"}], publish_date="2016", isbn_10=[None, "5"])),
        ("/b/4", payload(title="Alone", works=[{"key": ""}], isbn_13=[""])),
        ("/b/5", payload(works=[{"key": "/w/1"}], publish_date="1999", isbn_13=["1"])), ("/b/6", "{")])
    tiny = cover(1)[:20]  # cut short
    return records, log(spark, [(URL % 1, 200, cover(1)), (URL % 2, 200, cover(2)), (URL % 3, 404, cover(3)), (URL % 4, 200, tiny), (URL % 5, 200, cover(5))])


def test_coverage_by_year(shelf):
    found = sorted(map(tuple, books.search_coverage(*shelf).collect()))
    assert found == [(2012, 1, 1, 1), (2015, 1, 0, 0), (2016, 2, 2, 1)]


def test_works_take_the_newest_title_and_the_first_cover(shelf):
    found = sorted(map(tuple, books.works(*shelf).collect()))
    assert found == [("/b/4", "Alone", 1, 2015, 2015, None), ("/w/1", None, 3, 2012, 2016, URL % 5)]


def test_changes_between_dump_and_delta(spark):
    when = datetime.datetime(2020, 1, 1)
    dump = [("/b/1", payload()), ("/b/2", payload()), ("/b/3", payload()), ("/b/4", payload(publish_date="1990")), ("/b/5", payload()), ("/b/6", payload())]
    dump = spark.createDataFrame([("/type/edition", k, 2, when, j) for k, j in dump], "type string, key string, revision int, last_modified timestamp_ntz, json_column string")
    lines = [("/type/edition", "/b/1", 3, payload(title="B", number_of_pages="200")), ("/type/delete", "/b/2", 3, "{}"), ("/type/edition", "/b/3", 1, payload(title="stale")),
             ("/type/edition", "/b/4", 3, payload()), ("/type/edition", "/b/5", 3, payload()), ("/type/edition", "/b/7", 1, payload())]
    delta = spark.createDataFrame([("f", i, f"{t}\t{k}\t{r}\t2020-01-02T00:00:00\t{j}") for i, (t, k, r, j) in enumerate(lines * 2)],
                                  "file_name string, line_no long, line string")
    found = sorted(map(tuple, books.changes(dump, delta).collect()))
    assert found == [("/b/1", "changed", ["title"]), ("/b/2", "removed", None), ("/b/4", "added", None), ("/b/7", "added", None)]


def test_standard_isbns(spark):
    thirteen = ["978-0-306-40615-7", "9780306406158", " 9791034567890", "9770306406157", "isbn 0-306-40615-2", "", None, "978-0-306-40615-7"]
    ten = ["0-8044-2957-x", "080442957X", "0000000000", "0804429570", "12", "ISBN"]
    records = current(spark, [("/b/1", json.dumps({"isbn_13": thirteen, "isbn_10": ten})), ("/b/2", '{"isbn_13": "9780306406157"}'), ("/b/3", None)])
    found = {r.isbn: (r.isbn_13, r.reason) for r in books.standard_isbns(records).collect()}
    assert found == {
        "978-0-306-40615-7": ("9780306406157", None), "9780306406158": (None, "check_digit"), " 9791034567890": (None, "check_digit"),
        "9770306406157": (None, "malformed"), "isbn 0-306-40615-2": ("9780306406157", None), "0-8044-2957-x": ("9780804429573", None),
        "080442957X": ("9780804429573", None), "0000000000": (None, "placeholder"), "0804429570": (None, "check_digit"), "12": (None, "malformed"), "ISBN": (None, "malformed")}


def test_precision_counts_judged_hits_only(spark):
    hits = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "a")], "query_id long, image_url string")
    judged = spark.createDataFrame([(1, "a", True), (1, "a", True), (1, "b", False), (1, "c", None), (2, "a", False), (9, "a", True)],
                                   "query_id long, image_url string, relevant boolean")
    found = sorted(map(tuple, quality.search_precision({"some": hits, "none": hits.limit(0)}, judged).collect()))
    assert found == [("none", 0, 0, 0, None), ("some", 2, 4, 2, pytest.approx(1 / 3))]


def test_title_collisions(spark):
    rows = [("u1", "T", "1", axis(1)), ("u2", "T", "1", axis(2)), ("u3", "T", None, axis(2)), ("u4", "t", "2", axis(1)), ("u5", "S", "2", axis(0.0)),
            ("u6", "S", "3", axis(-0.0)), ("u7", None, "3", axis(1)), ("u8", None, "3", axis(2)), ("u9", "", "4", axis(1)), ("u9", "", "5", axis(2))]
    found = quality.title_collisions(spark.createDataFrame(rows, "image_url string, title string, key string, image_embedding array<float>"))
    assert sorted(map(tuple, found.collect())) == [("", 2, 2), ("T", 2, 1)]


def test_only_replaced_covers_are_encoded_again(spark, scratch):
    """b's picture was replaced; a came again in another format, c failed later, d never was real before, e is unknown."""
    wide = cover(1, width=3)
    same = log(spark, [("a", 200, cover(1)), ("b", 200, cover(1)), ("c", 200, cover(1)), ("d", 200, b"<html>"), ("a", 200, cover(1) + b" "), ("b", 200, cover(2)),
                       ("b", 200, wide), ("c", 200, cover(5)), ("c", 500, None), ("d", 200, cover(7))])
    old = spark.createDataFrame([(u, "t", None, v) for u, v in [("a", axis(1)), ("b", axis(1)), ("b", None), ("c", [1.0]), ("d", axis(4)), ("e", axis(5))]], COVERS)
    factory, seen = counting(spark, lambda image: axis(image.shape[1]))
    new = refresh.renew_embeddings(spark, old, same, factory, f"{scratch}/new")
    value = lambda df: sorted((r.image_url, (r.image_embedding or [None])[0]) for r in df.collect())
    assert new.columns == old.columns and value(new) == [("a", 1.0), ("b", 3.0), ("b", 3.0), ("c", 1.0), ("d", 4.0), ("e", 5.0)]
    assert seen.value == 1 and value(refresh.renew_embeddings(spark, new, same, factory, f"{scratch}/again")) == value(new)
    assert new.filter(F.size("image_embedding") == 1).count() == 1


def test_keyword_search_matches_plain_python(spark, monkeypatch):
    import math
    import re

    monkeypatch.setattr(keywords, "CHUNK", 2)
    texts = {"/b/1": ("The Red fox", "a fox; a FOX's den"), "/b/2": ("Red", None), "/b/3": (None, {"type": "/type/text", "value": "den of the wolf"}),
             "/b/4": ("Été 2020", "été"), "/b/5": ("Red", None), "/b/6": (None, None)}
    records = current(spark, [(k, payload(title=t, description=d)) for k, (t, d) in texts.items()])
    asked = ["red FOX fox!", "den", "ÉTÉ, 2020?", "nothing here", "", None, "the the red wolf"]
    requests = spark.createDataFrame([(i, "text", t) for i, t in enumerate(asked)] + [(99, "image", "red")], "query_id long, criterion string, query_text string")
    words = lambda text: re.findall(r"\w+", (text or "").lower())
    held = {k: words(t) + words(d["value"] if isinstance(d, dict) else d) for k, (t, d) in texts.items()}
    n, mean, want = len(held), sum(map(len, held.values())) / len(held), []
    for i, text in enumerate(asked):
        scores = []
        for key, own in held.items():
            score = 0
            for w in set(words(text)) & set(own):
                having = sum(w in other for other in held.values())
                f = own.count(w)
                score += math.log(1 + (n - having + 0.5) / (having + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
            if set(words(text)) & set(own):
                scores.append((-round(score, 6), key))
        want += [(i, rank, key, texts[key][0], pytest.approx(-s, abs=2e-6)) for rank, (s, key) in enumerate(sorted(scores)[:3], 1)]
    found = keywords.keyword_search(requests, records, k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == want
    assert keywords.keyword_search(requests, records.limit(0)).count() == 0
