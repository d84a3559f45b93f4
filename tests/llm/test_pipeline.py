"""The stages one after the other, on the table with nulls and repeated rows."""

import corpus_pipeline
from tests.llm import brute


def test_every_stage_keeps_the_columns_and_takes_effect(spark, tables, scratch):
    folder = tables["odd"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    before = docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        assert after.columns == docs.columns, name
        rows = [(r.doc_id, r.text) for r in after.collect()]
        if name == "language":
            assert 0.9 * before < len(rows) < before
        if name == "line dedup":
            assert all(n == 0 for _, _, n, _ in brute.deduplicated_lines(rows))
        if name == "near copies":
            assert len(rows) < docs.count() and len({d for d, _ in rows}) == len(rows)
            assert all(d == c for d, _, c in brute.components(rows))
        if name == "decontamination":
            assert len(rows) < docs.count() and not any(r[5] for r in brute.contaminated(rows, items))
        docs = after
    assert docs.count() > 0
