"""The vector collection: a table of ``(id, title, image_embedding)`` rows that search reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_vector_collection(
    spark: SparkSession, collection: DataFrame, path: str, rejected: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> int:
    """Recreate the collection at ``path`` and quarantine rejected rows.

    The table is replaced, never appended to.  After writing, the ids are
    checked for uniqueness on the written files (an aggregation with a
    map-side combine, so no id list reaches the driver); a duplicate raises.
    Returns the number of rows written.
    """
    collection.write.mode("overwrite").parquet(path)
    if rejected is not None and quarantine_path is not None:
        rejected.write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(path)
    stats = written.agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids")).first()
    if stats["rows"] != stats["ids"]:
        raise ValueError(f"vector collection ids are not unique: {stats['rows']} rows, {stats['ids']} ids")
    return stats["rows"]
