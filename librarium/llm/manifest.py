"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is part of it.

The rows of each tree are put in order and cut into aligned blocks of
``fanout ** levels`` leaves.  A block's own subtree is hashed in one task.  Then
the blocks exchange roots as in a butterfly network: in every round each block
gets the subtree roots of the other ``fanout - 1`` members of its aligned group,
notes them as the next part of its proofs and hashes the group's parent itself.
So every block ends with the whole tree's root and the upper part of its
proofs, and nothing has to be sent back down.  Rows never meet in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librarium.llm.storage import broadcast_if_small, stored
from librarium.session import materialize


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's values: each ``-`` if null, else its length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _steps() -> Column:
    return F.arrays_zip("left", "right")


def proof_digest() -> Column:
    """One digest of a proof (columns ``left, right``): of all siblings from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(_steps(), lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column) -> Column:
    """The root that ``leaf`` leads to along a proof (columns ``left, right``); equal to the dataset's root if the leaf is in it."""
    return F.aggregate(_steps(), leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _positions(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with each one's position in its tree (``_at``) and the tree's number of leaves (``_size``).

    Sorted by ranges; a table with a row for each tree in each partition shifts the positions in a partition.
    """
    keys = ["_tree", *order, "_row"]
    ranged = materialize(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys))
    rows = ranged.withColumns({"_part": F.spark_partition_id(), "_in": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    runs = rows.groupBy("_tree", "_part").agg(F.min("_in").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = stored(runs.select("_tree", "_part", (before - F.col("first")).alias("_shift"), F.sum("n").over(tree).alias("_size")))
    return rows.join(broadcast_if_small(shifts), ["_tree", "_part"]).withColumn(
        "_at", F.col("_in") + F.col("_shift")).drop("_part", "_in", "_shift", "_row")


def _climb(nodes: list[str], fanout: int) -> tuple[list[str], list[str], list[str]]:
    """The next level, and for every node what stands left and right of it in its run."""
    runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    return ([hashlib.sha256("".join(run).encode()).hexdigest() for run in runs],
            ["".join(run[:j]) for run in runs for j in range(len(run))],
            ["".join(run[j + 1 :]) for run in runs for j in range(len(run))])


def _subtree(block: pa.Table, fanout: int, levels: int) -> tuple[str, list[list[str]], list[list[str]]]:
    """A sorted block's root and every level's siblings.  Alone in its tree, it ends where one node is left."""
    nodes, left, right = block.column("leaf").to_pylist(), [], []
    whole = block.column("_size")[0].as_py() <= fanout**levels
    while len(nodes) > 1 if whole else len(left) < levels:
        nodes, *beside = _climb(nodes, fanout)
        left.append(beside[0])
        right.append(beside[1])
    return nodes[0], left, right


def _roots(block: pa.Table, fanout: int, levels: int) -> pa.Table:
    root = _subtree(block.sort_by("_at"), fanout, levels)[0]
    size = -(-block.column("_size")[0].as_py() // fanout**levels)
    return pa.table({"_tree": block.column("_tree")[:1], "_block": block.column("_block")[:1],
                     "blocks": pa.array([size], pa.int64()), "node": [root]})


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """``_tree, _block, node, left, right``: the tree's root and the way to it from each block's root."""
    empty = F.array().cast("array<string>")
    blocks = stored(blocks.withColumns({"left": empty, "right": empty}))
    most, reach = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while reach < most:
        digit = F.floor(F.col("_block") / reach) % fanout
        group = F.floor(F.col("_block") / (reach * fanout)) * fanout
        # From each subtree of the group one block tells its root: the one in the same place, or else the last.
        asked = blocks.filter(F.col("blocks") > reach).select(
            "_tree", "_block", "blocks", digit.alias("own"), group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("digit"))
        start = (F.col("group") + F.col("digit")) * reach
        asked = asked.filter(start < F.col("blocks")).withColumn("from", F.least(start + F.col("_block") % reach, F.col("blocks") - 1))
        told = asked.join(blocks.select("_tree", F.col("_block").alias("from"), "node"), ["_tree", "from"]).groupBy("_tree", "_block", "own").agg(
            F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("run"))  # at most ``fanout`` nodes
        joined = lambda keep: F.array_join(F.filter("run", keep)["node"], "")
        told = told.select("_tree", "_block", F.struct(
            F.array(joined(lambda x: x["digit"] < F.col("own"))).alias("left"), F.array(joined(lambda x: x["digit"] > F.col("own"))).alias("right"),
            F.sha2(joined(lambda x: F.lit(True)), 256).alias("node")).alias("next"))
        blocks = stored(blocks.join(told, ["_tree", "_block"], "left").select(
            "_tree", "_block", "blocks", F.coalesce("next.node", "node").alias("node"),
            F.concat("left", F.coalesce("next.left", empty)).alias("left"), F.concat("right", F.coalesce("next.right", empty)).alias("right")))
        reach *= fanout
    return blocks.drop("blocks")


def _proofs(block: pa.Table, upper: pa.Table, fanout: int, levels: int) -> pa.Table:
    """The block's rows with the tree's root and their whole proofs."""
    block = block.sort_by("_at")
    _, left, right = _subtree(block, fanout, levels)
    n, spans = len(block), [fanout**k for k in range(len(left))]

    def lists(near, far):
        values = [x for i in range(n) for x in (*[level[i // span] for level, span in zip(near, spans)], *far)]
        return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (len(near) + len(far)), pa.array(values, pa.string()))

    out = block.drop_columns(["_at", "_size", "_block"])
    for name, column in (("root", pa.array(upper.column("node").to_pylist() * n, pa.string())),
                         ("left", lists(left, upper.column("left")[0].as_py())), ("right", lists(right, upper.column("right")[0].as_py()))):
        out = out.append_column(name, column)
    return out


def _tree(leaves: DataFrame, order: list[str], fanout: int, levels: int) -> DataFrame:
    """``leaves`` (``_tree, _row, leaf`` and others) with their tree's ``root`` and the proof ``left, right``."""
    placed = stored(_positions(leaves, order).withColumn("_block", F.floor(F.col("_at") / fanout**levels)))
    by_block = placed.groupBy("_tree", "_block")
    roots = placed.select("_tree", "_block", "_at", "_size", "leaf").groupBy("_tree", "_block").applyInArrow(
        lambda t: _roots(t, fanout, levels), "_tree string, _block long, blocks long, node string")
    upper = _exchange(roots, fanout)
    kept = [f for f in placed.schema.fields if f.name not in ("_at", "_size", "_block")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return by_block.cogroup(upper.groupBy("_tree", "_block")).applyInArrow(
        lambda a, b: _proofs(a, b, fanout, levels), f"{schema}, root string, left array<string>, right array<string>")


def manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", fanout: int = 2, levels: int = 12) -> DataFrame:
    """``leaves`` (``leaf``, ``tree``, ``order`` and any others) with ``subroot``, ``root`` and the proof ``left, right``.

    Within each value of ``tree`` the leaves ascend by ``order``, nulls first;
    while several nodes remain, every ``fanout`` consecutive ones become the
    digest of their digests.  The roots of the trees, ascending by the value (null
    first), become one root in the same way.  Each step of a proof holds the
    digests left and right of the node, joined.  Rows that tie in ``order`` ascend
    by ``leaf``.  An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # as ordered as the values, without null
    own = stored(leaves.withColumns({"_tree": named, "_row": F.monotonically_increasing_id()}))
    lower = stored(_tree(own, [order, "leaf"], fanout, levels).withColumnRenamed("root", "subroot"))
    subroots = lower.groupBy(F.col("_tree").alias("part")).agg(F.first("subroot").alias("leaf")).withColumns(
        {"_tree": F.lit(""), "_row": F.lit(0)})
    upper = stored(_tree(subroots, ["part"], fanout, levels).select(
        F.col("part").alias("_tree"), "root", F.col("left").alias("_left"), F.col("right").alias("_right")))
    return lower.join(broadcast_if_small(upper), "_tree").withColumns(
        {"left": F.concat("left", "_left"), "right": F.concat("right", "_right")}).drop("_tree", "_left", "_right")
