"""Session-level helpers: where durable intermediate data may be written."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Data stored below it survives the loss of any executor.  A session on this
    machine alone may leave it unset and gets a new temporary folder; on a
    cluster that is an error, because executors would not see such a folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="librarium-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint root for this run's intermediate data."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, when it feeds several branches of a job.

    The rows are written with ``checkpoint()`` to the session's checkpoint
    folder, so every branch reads them back instead of recomputing them from
    the source, and a lost executor does not force a recomputation either.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read back.

    For steps that repeat: a checkpoint keeps the size its plan was estimated
    to have, and estimates multiply with every join until planning no longer
    ends; a table read back has its true size.  Order and partitions are not kept.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
