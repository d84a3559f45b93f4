"""Curating recent English fiction from a catalogue dump, and profiling the dump.

``recent_fiction`` keeps an edition when it lists English, its subjects
mention fiction but neither juvenile nor children (case-insensitive substring
tests on the subjects JSON text), it has at least 100 pages and it was
published in 2010 or later.  The whole chain is one scan, one JSON parse per
row and a run of fused filters, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.payload import EDITION_FIELDS
from librarium.operators import editions as ed
from librarium.operators import profile as pr
from librarium.sources.staged import read_staged_csv, write_report, write_sharded

CURATED_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f == "number_of_pages" else T.StringType()) for f in EDITION_FIELDS]
    + [T.StructField("year", T.IntegerType())]
)


def english_editions(dump: DataFrame) -> DataFrame:
    """Edition fields of every dump row whose languages list English."""
    return ed.filter_language(ed.project_editions(dump))


def curate(editions: DataFrame, min_pages: int = 100, min_year: int = 2010, whole_word: bool = False,
           keep=()) -> DataFrame:
    """Apply the six curation conditions to projected editions.

    Columns: ``keep`` columns, the ten edition fields (``number_of_pages`` as
    the parsed int), then ``year``.
    """
    df = ed.filter_language(editions)
    df = ed.exclude_subjects(df, ("juvenile", "children"))
    df = ed.require_subject(df, "fiction", whole_word=whole_word)
    df = ed.filter_min_pages(df, min_pages)
    df = ed.filter_min_year(df, min_year)
    return df.select(*keep, *EDITION_FIELDS, "year")


def recent_fiction(dump: DataFrame, min_pages: int = 100, min_year: int = 2010, whole_word: bool = False) -> DataFrame:
    """Recent English fiction not aimed at children, one row per qualifying dump row (repeats kept)."""
    return curate(ed.project_editions(dump), min_pages, min_year, whole_word)


def count_curated(curated: DataFrame) -> DataFrame:
    """The number of curated rows, as a one-row ``count`` table."""
    return curated.agg(F.count("*").alias("count"))


def fiction_year_counts(curated: DataFrame) -> DataFrame:
    """Curated rows per publication year."""
    return pr.year_counts(curated)


def stage_recent_fiction(dump: DataFrame, out_path: str, shards: int = 500, **conditions) -> int:
    """Curate and write the result as ``shards`` headed CSV files; return the kept row count.

    The count is collected with ``observe`` while the files are written, so
    the dump is scanned once, not once for the count and again for the write.
    """
    from pyspark.sql import Observation

    seen = Observation("curated")
    curated = recent_fiction(dump, **conditions).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_sharded(curated, out_path, shards=shards)
    return int(seen.get["rows"])


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read staged curated shards back with their explicit schema."""
    return read_staged_csv(spark, path, CURATED_SCHEMA)


def subject_entries(dump: DataFrame) -> DataFrame:
    """``key, subject`` for every subject entry of every English edition row."""
    return ed.explode_subjects(english_editions(dump), keep=("key",))


def profile_subjects(dump: DataFrame) -> DataFrame:
    """Subject entries of English editions counted per exact subject string, most frequent first."""
    return pr.rank_subjects(pr.subject_counts(subject_entries(dump)))


def profile_years(dump: DataFrame) -> DataFrame:
    """English editions counted per publication year (null year is one group)."""
    return pr.year_counts(ed.with_year(english_editions(dump)))


def subject_year_counts(dump: DataFrame) -> DataFrame:
    """Subject entries of English editions counted per (subject, year)."""
    english = ed.with_year(english_editions(dump))
    entries = ed.explode_subjects(english, keep=("year",))
    return entries.groupBy("subject", "year").agg(F.count("*").alias("count"))


def profile_catalog(dump: DataFrame, report_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The catalogue profile: (subject counts ranked, year counts).

    When ``report_path`` is given the year counts are written there as headed
    CSV, failing if a report already exists.
    """
    subjects = profile_subjects(dump)
    years = profile_years(dump)
    if report_path is not None:
        write_report(years, report_path)
    return subjects, years
