"""Keeping the catalogue current: latest revisions, delta merges and ISBN conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.functions.payload import parse_string_array, with_payload
from librarium.operators.joins import BROADCAST_ROWS, salted_join
from librarium.operators.revisions import latest_revisions, merge_revisions
from librarium.plans.curation import recent_fiction
from librarium.sources.dump import parse_delta_lines


def latest_editions(dump: DataFrame) -> DataFrame:
    """The current revision of every record that is still an edition."""
    return latest_revisions(dump)


def recent_fiction_current(dump: DataFrame, **conditions) -> DataFrame:
    """Recent fiction curated from each record's current revision: each edition at most once."""
    return recent_fiction(latest_editions(dump), **conditions)


def duplicate_isbns(current: DataFrame) -> DataFrame:
    """ISBN strings listed by two or more current records, with ``n_keys``.

    ``(key, isbn)`` pairs are made distinct first, then counted per ISBN; both
    steps pre-aggregate before their shuffle, so a placeholder ISBN shared by
    a large share of records stays cheap.
    """
    parsed = with_payload(current.select("key", "json_column"))
    lists = parsed.select(
        "key",
        F.concat(
            F.coalesce(parse_string_array(F.col("payload")["isbn_13"]), F.array().cast("array<string>")),
            F.coalesce(parse_string_array(F.col("payload")["isbn_10"]), F.array().cast("array<string>")),
        ).alias("isbns"),
    )
    pairs = lists.select("key", F.explode("isbns").alias("isbn")).filter(F.col("isbn") != "").distinct()
    counts = pairs.groupBy("isbn").agg(F.count("*").alias("n_keys"))
    return counts.filter(F.col("n_keys") >= 2)


def catalogue_upsert(dump: DataFrame, delta_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge delta lines into the dump's latest-revision catalogue.

    Returns ``(catalogue, rejected_lines)``.  Newer revisions replace older
    ones, new records join, and keys whose winner is a delete or redirect
    leave the catalogue.
    """
    good, rejected = parse_delta_lines(delta_lines)
    return merge_revisions(dump, good), rejected


def write_catalogue(spark: SparkSession, dump: DataFrame, delta_lines: DataFrame, table_path: str,
                    quarantine_path: str) -> DataFrame:
    """Run :func:`catalogue_upsert` and write the catalogue (one row per key) and the rejected lines.

    The table is rewritten as a whole from the dump and all delta lines, so a
    re-run over the same files leaves it unchanged.
    """
    catalogue, rejected = catalogue_upsert(dump, delta_lines)
    catalogue.write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


def stale_delta_lines(dump: DataFrame, delta_lines: DataFrame, hot_rows: int = 100_000,
                      broadcast_keys: int = BROADCAST_ROWS) -> DataFrame:
    """Good delta lines older than their record's current revision in the dump: lines that cannot take effect.

    ``current_revision`` is the dump's greatest revision of the key (any
    type).  Lines of brand-new keys are never stale.  Only the dump's key and
    revision columns are read; when the delta keys number at most
    ``broadcast_keys`` they are broadcast and the dump is filtered to them
    before the per-key maximum.  Lines of a very busy record are salted across
    tasks in the join.
    """
    good, _ = parse_delta_lines(delta_lines)
    counts = good.groupBy(F.col("key").alias("key")).agg(F.count("*").alias("n"))
    revisions = dump.filter(F.col("revision").isNotNull()).select("key", "revision")
    if counts.count() <= broadcast_keys:
        revisions = revisions.join(F.broadcast(counts.select("key")), "key", "left_semi")
    current = revisions.groupBy(F.col("key").alias("__k")).agg(F.max("revision").alias("current_revision"))
    joined = salted_join(good, current, "key", "__k", counts, hot_rows=hot_rows, order_cols=("file_name", "line_no"))
    stale = joined.filter(F.col("revision") < F.col("current_revision"))
    return stale.select("file_name", "line_no", "key", "revision", "current_revision")
