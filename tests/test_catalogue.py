"""Revision merging laws: idempotent, order-free, stale lines change nothing."""

from pyspark.sql import functions as F

from librarium.operators.revisions import latest_revisions, merge_revisions
from librarium.plans import catalogue, jobs
from librarium.sources.dump import parse_delta_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reapplying_and_reordering_delta_lines(spark, tables):
    folder = tables["odd"]
    dump = jobs.table(spark, folder, "edition_dump")
    good, _ = parse_delta_lines(jobs.table(spark, folder, "dump_delta_lines"))
    once = merge_revisions(dump, good)
    twice = merge_revisions(dump, good.unionByName(good))
    assert _rows(once) == _rows(twice)
    files = sorted(r[0] for r in good.select("file_name").distinct().collect())
    first, rest = good.filter(F.col("file_name") == files[-1]), good.filter(F.col("file_name") != files[-1])
    staged = merge_revisions(dump, first.unionByName(rest))
    assert _rows(staged) == _rows(once)


def test_latest_editions_drop_deleted_records(spark):
    # Dump rows made up for the test.
    rows = [
        ("/type/edition", "/books/A", 1, None, '{"title": "old"}'),
        ("/type/delete", "/books/A", 2, None, "{}"),
        ("/type/edition", "/books/B", 1, None, '{"title": "b1"}'),
        ("/type/edition", "/books/B", 2, None, '{"title": "b2"}'),
        ("/type/edition", "/books/B", 2, None, '{"title": "b2"}'),
        ("/type/edition", "/books/C", None, None, '{"title": "no revision"}'),
    ]
    dump = spark.createDataFrame(rows, "type string, key string, revision int, last_modified timestamp_ntz, json_column string")
    got = {r["key"]: r["json_column"] for r in latest_revisions(dump).collect()}
    assert got == {"/books/B": '{"title": "b2"}'}


def test_parsed_lines_and_header_reading_counts(spark, tables):
    lines = jobs.table(spark, tables["sf0.01"], "dump_delta_lines")
    good, rejected = parse_delta_lines(lines)
    assert good.count() + rejected.count() == lines.count()
    nonblank = lines.filter(F.trim(F.regexp_replace("line", "\r$", "")) != "")
    files = lines.groupBy("file_name").agg(F.min("line_no").alias("first"))
    first_nonblank = lines.join(files, "file_name").filter(
        (F.col("line_no") == F.col("first")) & (F.trim(F.regexp_replace("line", "\r$", "")) != ""))
    assert jobs.parse_dump_lines_header(spark, tables["sf0.01"]).count() == nonblank.count() - first_nonblank.count()


def test_duplicate_isbns_count_keys_once(spark):
    # Records and ISBNs made up for the test.
    rows = [
        ("/type/edition", "/books/A", 1, None, '{"isbn_10": ["0000000000", "0000000000"], "isbn_13": ["1"]}'),
        ("/type/edition", "/books/B", 1, None, '{"isbn_10": ["0000000000", ""], "isbn_13": null}'),
        ("/type/edition", "/books/C", 1, None, '{"isbn_10": [""], "isbn_13": ["1"]}'),
    ]
    dump = spark.createDataFrame(rows, "type string, key string, revision int, last_modified timestamp_ntz, json_column string")
    got = {r["isbn"]: r["n_keys"] for r in catalogue.duplicate_isbns(catalogue.latest_editions(dump)).collect()}
    assert got == {"0000000000": 2, "1": 2}


def test_bucketed_dump_needs_no_shuffle_for_current_revisions(spark, tables):
    from librarium.sources.dump import save_dump_table

    dump = jobs.table(spark, tables["sf0.001"], "edition_dump")
    save_dump_table(dump, "dump_by_key", buckets=4, mode="overwrite")
    stored = spark.table("dump_by_key")
    latest = latest_revisions(stored)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert _rows(latest) == _rows(latest_revisions(dump))
