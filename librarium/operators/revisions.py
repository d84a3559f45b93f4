"""Choosing the current revision of each record.

The winner of a key is the maximum of an ordering struct, computed with a
grouped ``max``.  Spark evaluates it as a partial aggregate on every task
before the shuffle, so a record rewritten millions of times contributes one
row per task, not millions of rows to one reducer, and no window sorts a
whole key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITION_TYPE = "/type/edition"


def latest_revisions(dump: DataFrame, keep_type: str | None = EDITION_TYPE) -> DataFrame:
    """One row per key: the revision with the greatest ``revision``, then ``last_modified``, then ``json_column``.

    Rows with a null revision are ignored; nulls order lowest.  When
    ``keep_type`` is set, keys whose winner has another type (a delete or a
    redirect) are dropped.  Columns: ``key, revision, last_modified,
    json_column`` (plus ``type`` when ``keep_type`` is None).
    """
    candidates = dump.filter(F.col("revision").isNotNull()).select(
        "key", F.struct("revision", "last_modified", "json_column", "type").alias("__w")
    )
    return _winners(candidates, keep_type)


def merge_revisions(dump: DataFrame, delta: DataFrame, keep_type: str | None = EDITION_TYPE) -> DataFrame:
    """Merge good delta lines into the dump's revisions and keep the winner of each key.

    Order: greatest revision, then greatest ``last_modified`` (null lowest),
    then a delta line over a dump row, then the later ``file_name`` and
    ``line_no``, then the greatest ``json_column``.  The result does not depend
    on the order in which delta files are applied, and applying the same lines
    again changes nothing.
    """
    return _winners(dump_candidates(dump).unionByName(delta_candidates(delta)), keep_type)


# Fields of a revision in the order that decides which revision wins.
WINNER_FIELDS = ("revision", "last_modified", "src", "file_name", "line_no", "json_column", "type")


def dump_candidates(dump: DataFrame) -> DataFrame:
    """``key, __w``: each dump row with a revision as a candidate (source 0, no file position)."""
    return dump.filter(F.col("revision").isNotNull()).select(
        "key",
        F.struct(
            "revision", "last_modified", F.lit(0).alias("src"), F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"), "json_column", "type",
        ).alias("__w"),
    )


def delta_candidates(delta: DataFrame) -> DataFrame:
    """``key, __w``: each good delta line as a candidate (source 1, with its file position)."""
    return delta.select(
        "key",
        F.struct("revision", "last_modified", F.lit(1).alias("src"), "file_name", "line_no", "json_column",
                 "type").alias("__w"),
    )


def stored_candidates(state: DataFrame) -> DataFrame:
    """``key, __w`` from a table of winners that keeps every ordering field."""
    return state.select("key", F.struct(*WINNER_FIELDS).alias("__w"))


def winners_with_order(candidates: DataFrame) -> DataFrame:
    """The winning candidate of each key with all its ordering fields (every type kept)."""
    won = candidates.groupBy("key").agg(F.max("__w").alias("__w"))
    return won.select("key", *[F.col(f"__w.{f}").alias(f) for f in WINNER_FIELDS])


def _winners(candidates: DataFrame, keep_type: str | None) -> DataFrame:
    won = candidates.groupBy("key").agg(F.max("__w").alias("__w"))
    cols = [
        "key",
        F.col("__w.revision").alias("revision"),
        F.col("__w.last_modified").alias("last_modified"),
        F.col("__w.json_column").alias("json_column"),
    ]
    if keep_type is None:
        return won.select(*cols, F.col("__w.type").alias("type"))
    return won.filter(F.col("__w.type") == keep_type).select(*cols)
