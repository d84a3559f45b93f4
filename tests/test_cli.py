"""The command-line runner lists and runs jobs that need only the tables folder."""

import os

from librarium.__main__ import main, runnable_jobs
from librarium.plans import jobs


def test_lists_jobs_without_models(capsys):
    names = runnable_jobs()
    assert "recent_fiction" in names and "text_search_exact" in names
    assert "cover_embeddings" not in names and "resume_cover_embedding" not in names
    assert main(["--list"]) == 0
    assert "recent_fiction:" in capsys.readouterr().out


def test_runs_a_job(spark, tables, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["count_curated", tables["sf0.001"], out]) == 0
    expected = jobs.count_curated(spark, tables["sf0.001"]).first()["count"]
    assert spark.read.parquet(out).first()["count"] == expected
