"""Exact copies, the manifest and the comparison of sources against plain Python and SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from librarium.llm import divergence, exact_copies, manifest, queries
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.test_documents import rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Made-up rows: nulls in every column, an empty and a long text, repeated rows, capitals beyond A-Z.
ODD = [(3, "a", "x", 4, "Same text"), (1, "b", "x", 4, "Same text"), (2, "a", "x", 5, "same text"), (4, None, None, None, None),
       (5, "", "", 0, ""), (6, "é", "é", 1, "É É é x-ray"), (None, "a", "x", 9, "Same text"), (7, "b", "x", None, "word " * 300_000),
       (8, "a", "é", 3, "É É"), (9, "a", "é", 3, "x É"), (14, "a", "z", 7, "one"), (14, "a", "z", 7, "one"), (15, "c", "x", 1, "12 3")]


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="module", params=["odd", "made up"])
def docs(request, spark, tables, tmp_path_factory):
    """A folder with a table of documents, and its rows."""
    folder = tables["odd"]
    if request.param != "odd":
        folder = str(tmp_path_factory.mktemp("made-up"))
        frame(spark, ODD).withColumn("row", F.lit(1)).write.parquet(f"{folder}/documents.parquet")
    return folder, [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(*SCHEMA.replace(",", "").split()[::2]).collect()]


def test_manifest_matches_plain_python(spark, docs):
    assert rows(queries.dataset_manifest(spark, docs[0])) == sorted(brute.manifest(docs[1]), key=str)


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 1), (4, 2)])
def test_blocks_agree_on_one_root(spark, fanout, levels):
    """Small blocks, so that the exchange takes several rounds and last groups are incomplete."""
    leaves = spark.range(77).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, F.lit("x")).alias("lang"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.manifest(leaves, fanout=fanout, levels=levels).withColumn("folded", manifest.fold(F.col("leaf"))).toPandas()
    at_once = manifest.manifest(leaves, fanout=fanout, levels=9).toPandas().set_index("doc_id")
    assert len(found) == 77 and set(found.folded) == set(found.root) == set(at_once.root)
    assert all(list(x) == list(at_once.left[i]) for i, x in zip(found.doc_id, found.left))
    assert manifest.manifest(leaves.limit(0)).count() == 0


def test_source_divergence_matches_plain_python(spark, docs, monkeypatch):
    want = sorted(brute.divergences([(r[2], r[1], r[4]) for r in docs[1]]), key=str)
    assert rows(queries.source_divergence(spark, docs[0])) == want
    monkeypatch.setattr(divergence, "HELD", 50)
    monkeypatch.setattr(divergence, "PIECE", 7)
    assert rows(queries.source_divergence(spark, docs[0])) == want


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergences(frame(spark, ODD).limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts, total = np.array([0, 5, 10**14 + 7]), 3 * 10**14 + 11
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_exact_copies_match_sql(spark, tables):
    from pathlib import Path

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables['sf0.01']}/documents.parquet')")
    sql = Path(exact_copies.__file__).with_suffix(".sql").read_text()
    assert_same_rows(queries.identical_texts(spark, tables["sf0.01"]), con, sql)


def test_exact_copies_of_odd_rows(spark):
    table = frame(spark, ODD)
    found = exact_copies.exact_copies(table).toPandas()
    assert len(found) == len(ODD) and (found.text_sha256.map(len) == 64).all()
    by = {i: (k, n, kept) for i, k, n, kept in zip(found.doc_id, found.keep_id, found.group_size, found.kept) if i != 14}
    assert by[3] == (3, 3, True) and by[1] == (3, 3, False) and by[2] == (2, 1, True) and by[4] == (5, 2, False)
    assert found[found.doc_id == 14].kept.tolist() in ([True, False], [False, True])
    clashing = table.selectExpr("*", "1 as doc", "2 as hash", "3 as several", "'x' as `a.b`")
    kept = exact_copies.drop_exact_copies(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 14, 15]
    assert exact_copies.exact_copies(table.limit(0)).count() == exact_copies.drop_exact_copies(table.limit(0)).count() == 0


def test_every_shared_cell_is_found(spark):
    cells = spark.range(200_000).selectExpr("pmod(xxhash64(id), 100000) as cell")
    bitmaps = exact_copies.shared_cells(cells)
    hit = cells.join(bitmaps, F.bitmap_bucket_number("cell") == F.col("bucket"), "left").filter(exact_copies.is_set(F.col("bits"), F.col("cell")))
    often = cells.groupBy("cell").count().filter("count > 1")
    assert {r.cell for r in hit.select("cell").distinct().collect()} == {r.cell for r in often.collect()}
