"""CSV staging keeps every row and value; the embedding CSV round trip is bit-exact."""

import math
import os
import struct

from pyspark.sql import functions as F

from librarium.plans import curation
from librarium.sources.dump import DUMP_SCHEMA, read_dump
from librarium.sources.staged import read_embedding_csv, write_embedding_csv, write_report
from tests.test_editions import EDGES, edition


def test_staged_csv_keeps_awkward_text(spark, scratch):
    rows = EDGES + [
        edition(40, title="  padded\ttitle, with comma  ", isbn_10=["0306406152"]),
        edition(42, title="", description=""),
        edition(43, title="\\N", description="\\\\N and \\"),
        edition(41, title="Титул 書名", description='line one\r\nline "two"\n\nline four'),
    ]
    curated = curation.recent_fiction(spark.createDataFrame(rows, DUMP_SCHEMA))
    path = os.path.join(scratch, "staged")
    assert curation.stage_recent_fiction(spark.createDataFrame(rows, DUMP_SCHEMA), path, shards=4) == curated.count()
    back = curation.read_curated(spark, path)
    assert sorted(back.collect(), key=repr) == sorted(curated.collect(), key=repr)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4


def _bits(values):
    return [b"nan" if math.isnan(x) else struct.pack(">f", x) for x in values]


def test_embedding_csv_is_bit_exact(spark, scratch):
    values = [0.1, 1e-5, -3.4028235e38, 1.4e-45, float("nan"), 0.0, -0.0, 123456.789]
    df = spark.createDataFrame([("k", values), ("j", [2.5])], "key string, image_embedding array<float>")
    path = os.path.join(scratch, "emb")
    write_embedding_csv(df, path)
    schema = "key string, image_embedding_str string"
    from pyspark.sql.types import _parse_datatype_string

    back = {r["key"]: r["image_embedding"] for r in read_embedding_csv(spark, path, _parse_datatype_string(schema)).collect()}
    assert _bits(back["k"]) == _bits([struct.unpack(">f", struct.pack(">f", v))[0] for v in values])


def test_dump_reader_and_report(spark, scratch):
    # A two-line dump written in the catalogue's tab-separated format, made up for the test.
    dump_path = os.path.join(scratch, "dump.txt")
    with open(dump_path, "w", encoding="utf-8") as f:
        f.write('/type/edition\t/books/A\t3\t2021-03-04T05:06:07.123456\t{"title": "x \\"q\\""}\n')
        f.write('/type/delete\t/books/B\t1\t2021-03-04T05:06:07\t{"key": "/books/B"}\n')
    df = read_dump(spark, dump_path)
    assert df.count() == 2 and read_dump(spark, dump_path, header=True).count() == 1
    first = df.filter(F.col("key") == "/books/A").first()
    assert first["revision"] == 3 and first["json_column"] == '{"title": "x \\"q\\""}'
    report = os.path.join(scratch, "years")
    write_report(curation.profile_years(df), report)
    try:
        write_report(curation.profile_years(df), report)
        raise AssertionError("an existing report was overwritten")
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)


def test_collection_writer_replaces_and_checks_ids(spark, scratch):
    import pytest

    from librarium.sources.collection import write_vector_collection

    path = os.path.join(scratch, "collection")
    rows = spark.createDataFrame([(1, "a", [0.5]), (2, "b", [1.5])], "id long, title string, image_embedding array<float>")
    assert write_vector_collection(spark, rows, path) == 2
    assert write_vector_collection(spark, rows.limit(1), path) == 1
    twice = rows.unionByName(rows)
    with pytest.raises(ValueError):
        write_vector_collection(spark, twice, os.path.join(scratch, "dup"))


def test_embedding_table_in_both_formats(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    from librarium.sources.staged import read_embeddings, write_embeddings

    df = spark.createDataFrame([("k", [0.25, -1.0]), ("j", [])], "key string, image_embedding array<float>")
    write_embeddings(df, os.path.join(scratch, "p"), fmt="parquet")
    write_embeddings(df, os.path.join(scratch, "c"), fmt="csv")
    as_parquet = {r["key"]: r["image_embedding"] for r in read_embeddings(spark, os.path.join(scratch, "p")).collect()}
    schema = _parse_datatype_string("key string, image_embedding_str string")
    as_csv = {r["key"]: r["image_embedding"] for r in
              read_embeddings(spark, os.path.join(scratch, "c"), fmt="csv", schema=schema).collect()}
    assert as_parquet == as_csv == {"k": [0.25, -1.0], "j": []}
