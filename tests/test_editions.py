"""Edition parsing and curation on hand-built dump rows, including malformed ones."""

import json

from pyspark.sql import functions as F

from librarium.functions.payload import EDITION_FIELDS
from librarium.operators import editions as ed
from librarium.plans import curation as cur
from librarium.sources.dump import DUMP_SCHEMA

# A representative edition record, made up for the test; EDGES varies it one field at a time.
BASE = {
    "key": "/books/B1M", "title": "Book", "isbn_13": ["9780000000001"], "isbn_10": ["000000001X"],
    "publish_date": "March 3, 2015", "subjects": ["Fiction"], "genres": ["Novel"], "number_of_pages": 320,
    "languages": [{"key": "/languages/eng"}], "description": "Some text.",
}


def edition(i, drop=(), raw=None, **changes):
    record = dict(BASE, key=f"/books/E{i:02d}M", **changes)
    for name in drop:
        record.pop(name)
    text = raw if raw is not None else json.dumps(record)
    return ("/type/edition", record["key"], 1, None, text)


EDGES = [
    edition(1),
    edition(2, drop=("isbn_10",), number_of_pages=100, publish_date="2010"),
    edition(3, number_of_pages=99),
    edition(4, publish_date="2009"),
    edition(5, languages=[{"key": "/languages/fre"}]),
    edition(6, drop=("isbn_13",), languages=[{"key": "/languages/fre"}, {"key": "/languages/eng"}]),
    edition(7, subjects=["JUVENILE fiction"]),
    edition(8, subjects=["Fiction", "Parent and children"]),
    edition(9, subjects=["Nonfiction"], isbn_10=[]),
    edition(10, drop=("subjects",)),
    edition(11, publish_date="n.d."),
    edition(12, publish_date="1999, c2012"),
    edition(13, number_of_pages="xii, 300"),
    edition(14, drop=("languages",)),
    edition(15, raw=json.dumps(dict(BASE, key="/books/E15M"))[:-20]),
    edition(16, subjects=["Fiction", "Fiction"], isbn_13=["9780000000001", "9780000000001"], isbn_10=[""]),
    edition(17, number_of_pages="120.7"),
    edition(18, description={"type": "/type/text", "value": "a\nb"}),
    edition(19, description='He said "hi"\nthen left'),
    edition(20, raw=json.dumps(dict(BASE, key="/books/E20M")).replace("/", "\\/")),
]


def dump(spark, rows=EDGES):
    return spark.createDataFrame(rows, DUMP_SCHEMA)


def test_curation_edge_rows(spark):
    curated = cur.recent_fiction(dump(spark)).select("key").collect()
    keys = sorted(r["key"] for r in curated)
    assert keys == [f"/books/E{i:02d}M" for i in (1, 2, 6, 9, 16, 17, 18, 19, 20)]


def test_english_and_year_counts(spark):
    years = {r["year"]: r["count"] for r in cur.profile_years(dump(spark)).collect()}
    assert years == {None: 1, 1999: 1, 2009: 1, 2010: 1, 2015: 13}
    subjects = {r["subject"]: r["count"] for r in cur.profile_subjects(dump(spark)).collect()}
    assert subjects == {"Fiction": 15, "JUVENILE fiction": 1, "Nonfiction": 1, "Parent and children": 1}


def test_isbn_rows_default_and_both(spark):
    curated = cur.recent_fiction(dump(spark))
    default = {r["key"]: r["n"] for r in ed.explode_isbns(curated).groupBy("key").agg(F.count("*").alias("n")).collect()}
    both = {r["key"]: r["n"] for r in
            ed.explode_isbns(curated, require_both=True).groupBy("key").agg(F.count("*").alias("n")).collect()}
    assert default == {"/books/E01M": 2, "/books/E02M": 1, "/books/E06M": 1, "/books/E09M": 1, "/books/E16M": 3,
                       "/books/E17M": 2, "/books/E18M": 2, "/books/E19M": 2, "/books/E20M": 2}
    assert both == {"/books/E01M": 2, "/books/E09M": 1, "/books/E16M": 3, "/books/E17M": 2, "/books/E18M": 2,
                    "/books/E19M": 2, "/books/E20M": 2}
    positions = ed.explode_isbns(curated).filter(F.col("key") == "/books/E16M").orderBy("isbn_pos").collect()
    assert [(r["isbn_pos"], r["isbn_single"]) for r in positions] == [(0, "9780000000001"), (1, "9780000000001"), (2, "")]


def test_payload_rendering_laws(spark):
    record = {"key": "/books/X", "title": "a/b \u00e9 \U0001F642", "subjects": ["x/y", "\u00e9", None, 3, "\U0001F642"],
              "description": {"type": "/type/text", "value": "q\"\n\U0001F642"}, "number_of_pages": 120.70}
    plain = json.dumps(record, ensure_ascii=False)
    escaped = json.dumps(record, ensure_ascii=True).replace("/", "\\/")
    spaced = json.dumps(record, indent=2, ensure_ascii=False)
    rows = [("/type/edition", "/books/X", 1, None, t) for t in (plain, escaped, spaced)]
    got = ed.project_editions(dump(spark, rows)).collect()
    assert len({tuple(r) for r in got}) == 1
    row = got[0]
    assert row["title"] == "a/b \u00e9 \U0001F642"
    assert row["subjects"] == '["x/y","\u00e9",null,3,"\U0001F642"]'
    assert row["description"] == '{"type":"/type/text","value":"q\\"\\n\U0001F642"}'
    assert row["number_of_pages"] == "120.7"


def test_unreadable_payloads(spark):
    # Deliberately malformed payloads, made up for the test.
    bad = ['{"title":"x"} trailing', '[1,2]', '{"title":"trunc', '"str"', '{"a":1}{"b":2}', "", None, "null",
           "{'title': 'single quotes'}", '{"n": NaN}', '{"a":1,}']
    rows = [("/type/edition", f"/books/M{i}", 1, None, t) for i, t in enumerate(bad)]
    rows.append(("/type/edition", "/books/OK", 1, None, '  {"title":"fine"}  '))
    projected = ed.project_editions(dump(spark, rows)).collect()
    assert [r["title"] for r in projected].count(None) == len(bad)
    from librarium.operators.profile import malformed_payloads

    reasons = sorted((r["key"], r["reason"]) for r in malformed_payloads(dump(spark, rows)).collect())
    assert ("/books/M6", "null") in reasons and len(reasons) == len(bad)


def test_year_and_pages_readers(spark):
    from librarium.functions.text import extract_year, parse_pages

    dates = ["2015", "March 3, 2015", "2015-06-15", "c2015", "[2015?]", "1999, c2012", "20150301", "n.d.", "", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert [r[0] for r in df.select(extract_year(F.col("d"))).collect()] == [
        2015, 2015, 2015, 2015, 2015, 1999, 2015, None, None, None]
    pages = ["320", "120.7", " 250 ", "-5", "xii, 300", "300 p.", "1e3", "", None, "99999999999", "+7"]
    df = spark.createDataFrame([(p,) for p in pages], "p string")
    assert [r[0] for r in df.select(parse_pages(F.col("p"))).collect()] == [
        320, 120, 250, -5, None, None, None, None, None, None, 7]


def test_whole_word_fiction_is_a_subset(spark):
    rows = EDGES + [edition(30, subjects=["Non-fiction"]), edition(31, subjects=["Fiction."]),
                    edition(32, subjects=["Nonfiction"])]
    loose = {r["key"] for r in cur.recent_fiction(dump(spark, rows)).collect()}
    strict = {r["key"] for r in cur.recent_fiction(dump(spark, rows), whole_word=True).collect()}
    assert strict <= loose
    assert "/books/E32M" in loose and "/books/E32M" not in strict and "/books/E09M" not in strict
    assert {"/books/E30M", "/books/E31M"} <= strict


def test_fields_in_order(spark):
    assert tuple(cur.recent_fiction(dump(spark)).columns) == EDITION_FIELDS + ("year",)


def test_language_codes_read_each_element(spark):
    from librarium.operators.profile import language_codes

    rows = [('["eng", {"key":"/languages/fre"}]',), ('[{"key":"/languages/eng"},{"key":5},null,{"key":"/languages/eng"}]',),
            ('{"key":"/languages/ger"}',), ("[]",), (None,), ('[[1],{"key":"/languages/spa","x":{"a":1}}]',)]
    df = spark.createDataFrame(rows, "languages string")
    got = [r[0] for r in df.select(language_codes(F.col("languages"))).collect()]
    assert got == [["fre"], ["eng"], None, [], None, ["spa"]]


def test_string_array_must_be_the_whole_text(spark):
    from pyspark.sql import functions as F

    from librarium.functions.payload import parse_string_array

    # Made-up list texts; the second to fourth are not exactly one array.
    texts = ['["a", null, "b"]', '["a"] tail', '["a"],["b"]', '{"a": 1}', " [] ", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_string_array(F.col("t")).alias("a"))
    assert [r.a for r in sorted(rows.collect())] == [["a", None, "b"], None, None, None, [], None]
