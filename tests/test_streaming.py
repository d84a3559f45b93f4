"""Streaming jobs end with the same tables as their batch counterparts, across a restart."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.plans import catalogue, jobs
from librarium.streaming import catalogue as sc
from librarium.streaming import search as ss
from librarium.streaming import tables as st


def _split_point(df, order_col):
    """A value of ``order_col`` that cuts the rows into two arrivals, found with an aggregate."""
    if isinstance(df.schema[order_col].dataType, T.StringType):
        names = df.groupBy(order_col).agg(F.count("*").alias("n")).orderBy(order_col).collect()
        return names[(len(names) - 1) // 2][order_col]
    return df.agg(F.percentile_approx(order_col, 0.5).alias("m")).first()["m"]


def _arrive_in_two_halves(spark, df, order_col, src, start):
    """Land the rows as files in two halves, running (and stopping) the stream after each."""
    split = _split_point(df, order_col)
    for half in (F.col(order_col) <= F.lit(split), ~(F.col(order_col) <= F.lit(split))):
        df.filter(half).repartition(3).write.mode("append").parquet(src)
        start(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)).awaitTermination()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalogue_stream_equals_batch_merge(spark, tables, scratch):
    folder = tables["odd"]
    dump = jobs.table(spark, folder, "edition_dump")
    lines = jobs.table(spark, folder, "dump_delta_lines")
    root = os.path.join(scratch, "cat")
    _arrive_in_two_halves(spark, lines, "file_name", f"{root}/src", lambda s: sc.start_catalogue_stream(
        spark, dump, s, f"{root}/table", f"{root}/quarantine", f"{root}/ckpt"))
    batch, rejected = catalogue.catalogue_upsert(dump, lines)
    assert _rows(sc.read_catalogue(spark, f"{root}/table")) == _rows(batch)
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == rejected.count()


def test_curation_stream_appends_each_line_once(spark, tables, scratch):
    folder = tables["sf0.01"]
    lines = jobs.table(spark, folder, "dump_delta_lines")
    root = os.path.join(scratch, "cur")
    _arrive_in_two_halves(spark, lines, "file_name", f"{root}/src",
                          lambda s: sc.start_curation_stream(s, f"{root}/out", f"{root}/ckpt"))
    from librarium.functions.payload import edition_columns, with_payload
    from librarium.plans.curation import curate
    from librarium.sources.dump import parse_delta_lines

    good, _ = parse_delta_lines(lines)
    editions = with_payload(good).select("file_name", "line_no", *edition_columns())
    assert _rows(spark.read.parquet(f"{root}/out")) == _rows(curate(editions, keep=("file_name", "line_no")))


def test_text_search_stream_equals_batch(spark, tables, scratch):
    folder = tables["sf0.01"]
    requests = jobs.table(spark, folder, "search_requests")
    corpus = jobs.table(spark, folder, "cover_vectors")
    root = os.path.join(scratch, "search")
    _arrive_in_two_halves(spark, requests, "asked_at", f"{root}/src",
                          lambda s: ss.start_text_search_stream(s, corpus, f"{root}/out", f"{root}/ckpt"))
    streamed = spark.read.parquet(f"{root}/out").drop("batch")
    assert _rows(streamed) == _rows(jobs.text_search_exact(spark, folder))


def test_cover_stream_equals_batch(spark, tables, scratch):
    from tests.encoders import mean_colour_factory

    folder = tables["odd"]
    fetches = jobs.table(spark, folder, "cover_fetches")
    root = os.path.join(scratch, "covers")
    _arrive_in_two_halves(spark, fetches, "fetched_at", f"{root}/src", lambda s: ss.start_cover_embedding_stream(
        spark, s, mean_colour_factory, f"{root}/table", f"{root}/ckpt"))
    batch = jobs.embed_cover_images(spark, folder, mean_colour_factory)
    assert _rows(ss.read_cover_embeddings(spark, f"{root}/table")) == _rows(batch)


def test_changes_are_stored_alone_and_folded_in_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(st, "FOLD", 3)
    root = os.path.join(scratch, "keyed")
    greatest = lambda rows: rows.groupBy("key").agg(F.max("n").alias("n"))
    frame = lambda rows: spark.createDataFrame(rows, "key string, n long")
    assert st.read_table(spark, root, greatest) is None
    st.write_version(frame([(f"k{i}", 0) for i in range(50)]), root, 0)
    want = {f"k{i}": 0 for i in range(50)}
    for version in range(1, 6):
        rows = [("k1", version), ("k2", -version), ("k2", -9), (f"new{version}", 1)]
        for _ in range(2):  # a replay changes nothing
            st.apply_changes(frame(rows), root, version, greatest)
        want |= {"k1": version, f"new{version}": 1}
        assert st.has_version(spark, root, version) and not st.has_version(spark, root, version + 1)
        assert dict(map(tuple, st.read_table(spark, root, greatest).collect())) == want
    assert sorted(os.listdir(root)) == [f"changes={n:012d}" for n in (1, 2, 4, 5)] + [f"v={n:012d}" for n in (0, 3)]
    assert spark.read.parquet(f"{root}/changes={4:012d}").count() == 3
