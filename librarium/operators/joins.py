"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task by join_small.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side that is usually small, broadcasting it only when it has at most ``max_rows`` rows.

    The row count is checked with one aggregation; above the bound the join
    falls back to a shuffle join (where adaptive execution may still split
    skewed partitions).
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, counts: DataFrame,
                hot_rows: int, salts: int = 64, order_cols=()) -> DataFrame:
    """Inner join of ``big`` with ``small`` (unique on ``small_key``), splitting hot keys over ``salts`` tasks.

    ``counts`` holds ``key, n`` for the keys of ``big``.  Keys with more than
    ``hot_rows`` rows are hot: their ``big`` rows get a salt from a hash of
    ``order_cols`` (so a retried task salts the same way) and their ``small``
    row is copied once per salt.  Other keys join unsalted.  The hot-key list
    is broadcast; it holds at most ``rows / hot_rows`` keys.
    """
    hot = counts.filter(F.col("n") > hot_rows).select(F.col("key").alias("__hot"), F.lit(True).alias("__is_hot"))
    hot = F.broadcast(hot)
    cols = [F.col(c) for c in order_cols] or [F.col(big_key)]
    salted_big = big.join(hot, big[big_key] == F.col("__hot"), "left").withColumn(
        "__salt",
        F.when(F.col("__is_hot"), F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int")).otherwise(F.lit(0)),
    ).drop("__hot", "__is_hot")
    salted_small = small.join(hot, small[small_key] == F.col("__hot"), "left").withColumn(
        "__salt",
        F.explode(F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__hot", "__is_hot")
    joined = salted_big.join(salted_small, (salted_big[big_key] == salted_small[small_key])
                             & (salted_big["__salt"] == salted_small["__salt"]))
    return joined.drop("__salt")
