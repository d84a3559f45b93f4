"""Delta-file lines: strict parsing with quarantine, and the lenient headed reading."""

import json

from pyspark.sql import functions as F

from librarium.operators.editions import payload_maps, project_editions
from librarium.sources.dump import parse_delta_lines, read_delta_lines_with_header

GOOD_JSON = '{"key": "/books/A", "title": "A"}'

# Delta-file lines made up for the test, one per case.
LINES = [
    ("f1.tsv", 1, "type\tkey\trevision\tlast_modified\tjson"),
    ("f1.tsv", 2, f"/type/edition\t/books/A\t5\t2026-12-01T04:05:06.123456\t{GOOD_JSON}"),
    ("f1.tsv", 3, f"/type/edition\t/books/A\t5\t2026-12-01T04:05:06.123456\t{GOOD_JSON}"),
    ("f1.tsv", 4, ""),
    ("f1.tsv", 5, f"/type/edition\t/books/B\t6\t2026-12-01T04:05:06\t{GOOD_JSON}\r"),
    ("f1.tsv", 6, f"/type/edition\t/books/C\tsix\t2026-12-01T04:05:06\t{GOOD_JSON}"),
    ("f1.tsv", 7, f"/type/edition\t/books/D\t6\t2026-13-01T04:05:06\t{GOOD_JSON}"),
    ("f1.tsv", 8, '/type/edition\t/books/E\t6\t2026-12-01T04:05:06\t{"key": "/books/E"'),
    ("f1.tsv", 9, f"/type/edition\t/books/F\t6\t{GOOD_JSON}"),
    ("f1.tsv", 10, f"/type/edition\t/books/G\t6\t2026-12-01T04:05:06\t{GOOD_JSON}\textra"),
    ("f2.tsv", 1, f"\ufeff/type/delete\t/books/H\t7\t2026-12-02T00:00:00\t{GOOD_JSON}"),
    ("f2.tsv", 2, f"\t/books/I\t7\t2026-12-02T00:00:00\t{GOOD_JSON}"),
    ("f2.tsv", 3, "\r"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_strict_parse_and_quarantine(spark):
    good, rejected = parse_delta_lines(lines(spark))
    kept = sorted((r["file_name"], r["line_no"], r["key"], r["revision"]) for r in good.collect())
    assert kept == [("f1.tsv", 2, "/books/A", 5), ("f1.tsv", 3, "/books/A", 5), ("f1.tsv", 5, "/books/B", 6),
                    ("f2.tsv", 1, "/books/H", 7)]
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in rejected.collect()}
    assert reasons == {
        ("f1.tsv", 1): "bad_revision", ("f1.tsv", 4): "field_count", ("f1.tsv", 6): "bad_revision",
        ("f1.tsv", 7): "bad_timestamp", ("f1.tsv", 8): "bad_payload", ("f1.tsv", 9): "field_count",
        ("f1.tsv", 10): "field_count", ("f2.tsv", 2): "empty_type_or_key", ("f2.tsv", 3): "field_count",
    }
    b = good.filter(F.col("key") == "/books/B").first()
    assert b["json_column"] == GOOD_JSON and str(b["last_modified"]) == "2026-12-01 04:05:06"
    assert rejected.filter(F.col("line_no") == 1).first()["line"].startswith("type\t")


def test_headed_reading_drops_first_line_of_each_file(spark):
    rows = read_delta_lines_with_header(lines(spark)).collect()
    assert len(rows) == 13 - 2 - 2
    by_key = {r["key"]: r for r in rows}
    assert by_key["/books/C"]["revision"] is None and by_key["/books/D"]["last_modified"] is None
    assert str(by_key["/books/A"]["last_modified"]) == "2026-12-01"
    assert by_key["/books/G"]["json_column"] == GOOD_JSON and "/books/H" not in by_key


def test_payload_map_agrees_with_projection(spark):
    records = [{"key": "/books/P", "title": "t", "subjects": ["a", "b"], "number_of_pages": 12, "extra": {"x": [1]}},
               {"title": None, "genres": []}]
    dump = spark.createDataFrame([("/type/edition", f"/k{i}", 1, None, json.dumps(r)) for i, r in enumerate(records)],
                                 "type string, key string, revision int, last_modified timestamp_ntz, json_column string")
    maps = {r["key"]: r["payload"] for r in payload_maps(dump).collect()}
    assert maps["/k0"] == {"key": "/books/P", "title": "t", "subjects": '["a","b"]', "number_of_pages": "12",
                           "extra": '{"x":[1]}'}
    assert maps["/k1"] == {"title": None, "genres": "[]"}
    projected = project_editions(dump).collect()
    for row in projected:
        source = maps["/k0"] if row["title"] == "t" else maps["/k1"]
        for field, value in row.asDict().items():
            assert source.get(field) == value
