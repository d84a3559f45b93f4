"""Keyed tables updated by streaming micro-batches.

Each micro-batch stores only its own winning rows: ``<root>/changes=<n>`` holds
what batch ``n - 1`` brought, and ``<root>/v=<n>`` the whole table as of then.
Readers merge the newest whole version with the changes after it.  Every
``FOLD``-th batch writes a whole version, so readers never merge more than that
many change sets.  A ``_SUCCESS`` marker shows that a write finished.

A merge keeps the greatest row of each key.  A batch that is replayed after a
failure therefore changes nothing.  With Delta Lake or Iceberg available, the
same merge is a ``MERGE INTO`` on the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: After so many change sets the whole table is written again.
FOLD = 32


def _finished(spark: SparkSession, root: str) -> dict[str, list[int]]:
    """Numbers of the finished whole versions (``v``) and change sets (``changes``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {"v": [], "changes": []}
    for status in fs.listStatus(path) if fs.exists(path) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in found and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[kind].append(int(number))
    return found


def _path(root: str, kind: str, version: int) -> str:
    return f"{root.rstrip('/')}/{kind}={version:012d}"


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    """True when the table already holds version ``version``, whole or as changes."""
    return any(is_complete(spark, _path(root, kind, version)) for kind in ("v", "changes"))


def read_table(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The current table, or None when nothing was written; ``merge`` keeps one row of each key."""
    found = _finished(spark, root)
    whole = max(found["v"], default=-1)
    paths = [_path(root, "v", whole)] * (whole >= 0)
    changes = [_path(root, "changes", n) for n in sorted(found["changes"]) if n > whole]
    if not changes:
        return spark.read.parquet(*paths) if paths else None
    return merge(spark.read.parquet(*paths, *changes))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already finished it.

    A replayed micro-batch produces the same rows, so a finished write is
    kept; an unfinished one (left by a failed attempt of the same batch) is
    replaced.
    """
    if not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as the whole table of version ``version``, once."""
    write_once(df, _path(root, "v", version))


def apply_changes(changes: DataFrame, root: str, version: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Make version ``version`` from the one before it and ``changes``, which has the table's columns."""
    if version % FOLD:
        write_once(merge(changes), _path(root, "changes", version))
        return
    current = read_table(changes.sparkSession, root, merge)
    write_version(merge(changes if current is None else current.unionByName(changes)), root, version)
