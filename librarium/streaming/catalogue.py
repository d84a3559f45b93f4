"""Applying delta files to the catalogue, and curating from them, as they arrive.

The input is a stream of raw delta lines (``file_name, line_no, line``), for
example from ``spark.readStream`` over a folder the delta files land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.operators.revisions import (
    EDITION_TYPE,
    delta_candidates,
    dump_candidates,
    stored_candidates,
    winners_with_order,
)
from librarium.plans.curation import curate
from librarium.functions.payload import EDITION_FIELDS, edition_columns, with_payload
from librarium.sources.dump import parse_delta_lines
from librarium.streaming.tables import apply_changes, has_version, read_table, write_once, write_version


def _current(rows: DataFrame) -> DataFrame:
    return winners_with_order(stored_candidates(rows))


def start_catalogue_stream(spark: SparkSession, dump: DataFrame, lines: DataFrame, table_root: str,
                           quarantine_root: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming catalogue merge; returns the running ``StreamingQuery``.

    The table keeps every key's winning revision, deletes and redirects
    included, so a stale line arriving late cannot bring a removed record
    back; :func:`read_catalogue` shows the editions.  A batch writes only the keys it brings.  Rejected lines of batch
    ``b`` go to ``<quarantine_root>/batch=<b>``, rewritten on replay, so each
    is quarantined once.
    """
    if not has_version(spark, table_root, 0):
        write_version(winners_with_order(dump_candidates(dump)), table_root, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if has_version(spark, table_root, batch_id + 1):
            return
        good, rejected = parse_delta_lines(batch)
        write_once(rejected, f"{quarantine_root}/batch={batch_id}")
        apply_changes(winners_with_order(delta_candidates(good)), table_root, batch_id + 1, _current)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_catalogue(spark: SparkSession, table_root: str) -> DataFrame:
    """The current catalogue: one row per key whose winner is an edition."""
    state = read_table(spark, table_root, _current)
    return state.filter(F.col("type") == EDITION_TYPE).select("key", "revision", "last_modified", "json_column")


def start_curation_stream(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                          fmt: str = "parquet"):
    """Curate recent fiction from arriving delta lines and append each qualifying line once.

    Every good line counts (repeats and stale revisions included, as in batch
    curation).  The file sink's commit log makes the appends exactly-once
    across restarts.
    """
    good, _ = parse_delta_lines(lines)
    parsed = with_payload(good.select("file_name", "line_no", "json_column"))
    editions = parsed.select("file_name", "line_no", *edition_columns("payload", EDITION_FIELDS))
    curated = curate(editions, keep=("file_name", "line_no"))
    writer = curated.writeStream.format(fmt).option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").trigger(**(trigger or {"availableNow": True}))
    return writer.start()
