"""Profiles and checks against rows worked out by hand; all records are made up for the test."""

import json
import os

from librarium.plans import jobs

DUMP = "type string, key string, revision int, last_modified timestamp, json_column string"
COVERS = """title string, publish_date string, key string, subjects string, description string, genres string, number_of_pages int,
    languages string, isbn_single string, image_url string, image_embedding array<float>"""


def edition(language="eng", **fields):
    return json.dumps({"title": "A", "languages": [{"key": f"/languages/{language}"}], **fields})


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_record_types_and_subjects_by_year(spark, scratch):
    records = [
        ("/type/edition", "/books/1", edition(subjects=["Tea", "Tea", None, "tea"], publish_date="May 3, 1999")),
        ("/type/edition", "/books/1", edition(subjects=["Tea"], publish_date="1999")),
        ("/type/edition", "/books/2", edition(subjects=["Tea"])),
        ("/type/edition", "/books/3", edition("fre", subjects=["Tea"], publish_date="1999")),
        ("/type/edition", "/books/4", '{"title": '),
        ("/type/work", "/works/1", None),
        ("/type/Work", "/works/1", "{}"),
    ]
    folder = store(spark, scratch, "edition_dump", [(t, k, 1, None, j) for t, k, j in records], DUMP)
    assert found(jobs.dump_type_counts(spark, folder)) == [("/type/Work", 1, 1, 0), ("/type/edition", 5, 4, 1), ("/type/work", 1, 1, 1)]
    assert found(jobs.subject_year_counts(spark, folder)) == [("Tea", 1999, 3), ("Tea", None, 1), ("tea", 1999, 1)]


def test_first_reason_against_a_vector_is_named(spark, scratch):
    whole = [0.5] * 512
    cases = [
        ("a", "A", whole, None), ("b", None, None, "null_vector"), ("c", None, [], "wrong_dim"), ("d", "D", whole[1:], "wrong_dim"),
        ("e", None, whole[1:] + [None], "bad_element"), ("f", "F", whole[1:] + [float("nan")], "bad_element"), ("g", None, whole, "null_title"),
        ("h", "é" * 250, whole, None), ("i", "é" * 250 + "x", whole, "title_too_long"), ("a", "A", whole, None),
    ]
    rows = [(title, None, key, None, None, None, None, None, "1", "u", vector) for key, title, vector, _ in cases]
    folder = store(spark, scratch, "cover_vectors", rows, COVERS)
    assert found(jobs.validate_vectors(spark, folder)) == sorted([(key, "1", "u", reason) for key, _, _, reason in cases], key=str)
