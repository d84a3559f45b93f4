"""Joining documents whose sets of word shingles are similar, through an index of group counts.

A document's shingles are hashed into groups, and its group counts are a
point.  Two sets share at most the sum of the smaller count of each group, so a
tree over the points (here: leaves of similar size, each with its largest
counts) rules out most pairs unseen.  The rest are compared in full.

One tree over all documents would have to hold them in one place, so the
search is divided by shingles: two sets as similar as asked for share one of
their first few shingles in any fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from librarium.llm.components import components
from librarium.llm.lines import tag_of
from librarium.llm.shingles import U, mix, shingle_sets
from librarium.llm.storage import broadcast_if_small, stored

GROUPS = 256
LEAF = 32
#: Points of one shingle that are searched in one tree; larger blocks are divided and every two parts meet.
BLOCK = 4096
#: Pairs for each node of the largest block in the first turn.
PARTNERS = 8
#: Shingles gathered before they are sorted into buckets.
GATHERED = 1 << 20
#: Shingles in a bucket, about.
BUCKET = 1 << 22
#: The table of frequencies has ``2 ** SLOT_BITS`` bytes.
SLOT_BITS = 22


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles: documents with equal sets share it."""
    total, odd = shingles.sum(dtype=U, keepdims=True), np.bitwise_xor.reduce(shingles, keepdims=True)
    return int(mix(total * U(31) + odd + U(len(shingles))).view(np.int64)[0])


def _low(shingles: np.ndarray) -> np.ndarray:
    """The lower half of the hash range, without the leading 0 bit: enough to tell whose shingles occur elsewhere."""
    return shingles[: np.searchsorted(shingles, U(1 << 63))] << U(1)


def _sizes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), len(_low(s)), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"), width)]
        columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), *columns], ["doc_id", "tag", "n", "low", "node"])


PACKED = "bucket int, codes binary, nodes binary, lengths binary, credits binary, common binary, times binary"


def _buckets(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The lower half's shingles by their leading ``bits``, of many documents at once.

    Those that several of these documents have are known to be shared: they
    count as ``credits`` of their sets and travel once, in ``common``, with their
    ``times``.  So a shingle of very many documents stays a small part of its bucket.
    """
    def packed(sets):
        ids = np.array([set_id(s) for s in sets], np.int64)
        sets = [_low(s) for s in sets]
        of, codes = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets) >> U(32 - bits)
        every, which, times = np.unique(codes, return_inverse=True, return_counts=True)
        bucket = (codes >> U(32)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, of, codes, shared = bucket[order], of[order], codes[order].astype(np.uint32), times[which[order]] > 1
        turn = np.flatnonzero(np.r_[True, (np.diff(of) != 0) | (np.diff(bucket) != 0)]) if len(of) else np.empty(0, int)
        credits = np.add.reduceat(shared.astype(np.int32), turn, dtype=np.int32) if len(turn) else np.empty(0, np.int32)
        lengths = np.diff(np.r_[turn, len(of)]).astype(np.int32) - credits
        every, times = every[times > 1], times[times > 1].astype(np.int32)
        rows = []
        for b in np.unique(bucket):
            i, j = np.searchsorted(bucket, [b, b + 1])
            p, q = np.searchsorted(turn, [i, j])
            x, y = np.searchsorted(every >> U(32), np.array([b, b + 1], U))
            parts = (codes[i:j][~shared[i:j]], ids[of[turn[p:q]]], lengths[p:q], credits[p:q], every[x:y].astype(np.uint32), times[x:y])
            rows.append((int(b), *(part.tobytes() for part in parts)))
        kinds = (pa.int32(), *[pa.binary()] * 6)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)],
                                          [column.split()[0] for column in PACKED.split(", ")])

    held, size = [], 0
    for batch in batches:
        for s in shingle_sets(batch.column("text"), width):
            if len(s):
                held.append(s)
                size += len(s)
            if size >= GATHERED:
                yield packed(held)
                held, size = [], 0
    if held:
        yield packed(held)


def _shared(table: pa.Table, bits: int) -> pa.Table:
    """How many of each set's shingles in a bucket occur in another set too, and how frequent shingles are.

    The one row without ``node`` holds, for every slot of the bucket's hash range,
    the binary logarithm of its most frequent shingle's count.
    """
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    codes, common = join("codes", np.uint32), join("common", np.uint32)
    every, which = np.unique(np.r_[codes, common], return_inverse=True)
    count = np.bincount(which, np.r_[np.ones(len(codes)), join("times", np.int32)], len(every))
    ends = np.cumsum(join("lengths", np.int32), dtype=np.int64)
    found = np.r_[0, np.cumsum(count[which[: len(codes)]] > 1)]
    total = found[ends] - found[np.r_[0, ends[:-1]]] + join("credits", np.int32)
    most = np.zeros(1 << (SLOT_BITS - bits), np.uint8)
    slot = every.astype(np.int64) >> (32 - SLOT_BITS + bits)
    first = np.flatnonzero(np.r_[True, np.diff(slot) != 0])
    most[slot[first]] = np.log2(np.maximum.reduceat(count, first)).astype(np.uint8)
    some = total > 0
    return pa.table({"bucket": pa.array([table.column("bucket")[0].as_py()] * (int(some.sum()) + 1), pa.int32()),
                     "node": pa.concat_arrays([pa.array(join("nodes", np.int64)[some]), pa.nulls(1, pa.int64())]),
                     "shared": pa.array(np.r_[total[some], 0].astype(np.int64)),
                     "most": pa.array([None] * int(some.sum()) + [most.tobytes()], pa.binary())})


def rare_first(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """A set's shingles in an order that is the same for all sets and begins with rare ones.

    The frequency is known of the lower half of the hash range; the others follow.
    """
    low = _low(shingles)
    order = np.argsort(frequency[low >> U(64 - SLOT_BITS)], kind="stable")
    return np.r_[shingles[: len(low)][order], shingles[len(low) :]]


def _sets(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every wanted document's set, its group counts, and the shingles by which it is looked up."""
    for batch in batches:
        rows = []
        for s, node in zip(shingle_sets(batch.column("text"), width), batch.column("node").to_pylist()):
            if len(s) and set_id(s) == node:  # else another text of the same doc_id
                counts = np.bincount((mix(s) % U(GROUPS)).astype(np.int64), minlength=GROUPS)
                missed = (100 - percent) * len(s) // 100  # as many as a similar set may lack
                rows.append((node, len(s), s.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(),
                             rare_first(s, frequency)[: missed + 1].view(np.int64)))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                         ["node", "n", "shingles", "counts", "first"])


def _needed(a, b, percent: int):
    """The least overlap of sets of sizes ``a`` and ``b`` that makes them similar."""
    return -(-percent * (a + b) // (100 + percent))


def pair_share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each pair of nodes, the same in every block and either way round."""
    a, b = a.view(U), b.view(U)
    return mix(mix(a + b) ^ a ^ b) / 2.0**64


def tree_pairs(n: np.ndarray, rest: np.ndarray, counts: np.ndarray, label: np.ndarray, percent: int, node: np.ndarray | None = None,
               above: float = 0.0, upto: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points with different labels that may be similar and have their least common shingle here.

    With ``node``, only pairs whose ``pair_share`` is greater than ``above``, up to ``upto``.

    ``rest`` is how many of a set's ``n`` shingles do not precede the one by
    which the points were found; two sets share no more than that if it is the least they share.
    Group counts stop at 255, so what a set has beyond them is added to the bound.
    Points are sorted by size into leaves, those of a frequent label apart; a leaf's
    bound is taken before its points'.
    """
    _, which, size = np.unique(label, return_inverse=True, return_counts=True)
    order = np.lexsort((n, np.where(size[which] >= LEAF, which, -1)))
    n, rest, counts, label = n[order], rest[order], counts[order], label[order]
    node = node if node is None else node[order]
    beyond = n - counts.sum(1, dtype=np.int64)
    starts = np.arange(0, len(n), LEAF)
    least_n, most_n, most_rest, most_beyond = np.minimum.reduceat(n, starts), *(np.maximum.reduceat(x, starts) for x in (n, rest, beyond))
    most = np.maximum.reduceat(counts, starts)
    low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
    left, right = [], []
    for k, a in enumerate(starts):
        near = np.arange(k, len(starts))
        needed = _needed(least_n[k], least_n[near], percent)
        near = near[(np.minimum(most_rest[k], most_rest[near]) >= needed) & (np.minimum(most_n[k], most_n[near]) >= needed)
                    & ((low[near] != high[k]) | (high[near] != low[k]))]
        bound = np.minimum(most[k], most[near]).sum(1, dtype=np.int64) + np.minimum(most_beyond[k], most_beyond[near])
        i = slice(a, a + LEAF)
        for b in starts[near[bound >= _needed(least_n[k], least_n[near], percent)]]:
            j = slice(b, b + LEAF)
            needed = _needed(n[i, None], n[None, j], percent)
            fits = (np.minimum(rest[i, None], rest[None, j]) >= needed) & (label[i, None] != label[None, j])
            x, y = np.nonzero(np.triu(fits, 1) if a == b else fits)
            if node is not None and len(x):
                share = pair_share(node[a + x], node[b + y])
                now = (share > above) & (share <= upto)
                x, y = x[now], y[now]
            overlap = np.minimum(counts[a + x], counts[b + y]).sum(1, dtype=np.int64) + np.minimum(beyond[a + x], beyond[b + y])
            fits = overlap >= needed[x, y]
            left.append(order[a + x[fits]])
            right.append(order[b + y[fits]])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _search(batches: Iterator[pa.RecordBatch], percent: int, low: float, high: float) -> Iterator[pa.RecordBatch]:
    """Runs the tree search on every block of rows sorted by block, for one share of the pairs."""
    def pairs(block):
        node = block.node.to_numpy()
        a, b = tree_pairs(block.n.to_numpy(), block.rest.to_numpy(), np.frombuffer(b"".join(block.counts), np.uint8).reshape(-1, GROUPS),
                          block.label.to_numpy(), percent, node, low, high)
        return pd.DataFrame({"a": np.maximum(node[a], node[b]), "b": np.minimum(node[a], node[b])})

    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = pd.concat([rest, rows]) if rest is not None else rows
        if not len(rows):
            continue
        keys = rows[["first", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
        bounds = np.r_[0, cuts]
        found = [pairs(rows.iloc[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
        rest = rows.iloc[bounds[-1] :]
        if found:
            yield pa.RecordBatch.from_pandas(pd.concat(found).drop_duplicates(), preserve_index=False)
    if rest is not None and len(rest):
        yield pa.RecordBatch.from_pandas(pairs(rest), preserve_index=False)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (``a, b``) whose sets are similar."""
    @F.pandas_udf(BooleanType())
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        def check(p, q):
            p, q = np.frombuffer(p, U), np.frombuffer(q, U)
            both = len(np.intersect1d(p, q, assume_unique=True))
            return 100 * both >= percent * (len(p) + len(q) - both)

        return pd.Series([check(p, q) for p, q in zip(x, y)], dtype=bool)

    def side(name):
        """The sets that occur as ``name`` in a pair, so that no others are moved."""
        wanted = broadcast_if_small(pairs.select(name).distinct())
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set")).join(wanted, name, "left_semi")

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return stored(both.filter(similar("a_set", "b_set")).select("a", "b"))


def _joined(groups: DataFrame, similar: DataFrame) -> DataFrame:
    """``groups`` (``node, label``) with those joined that pairs of ``similar`` nodes link."""
    of = lambda name: groups.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    links = similar.join(of("a"), "a").join(of("b"), "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
    found = components(links).withColumnRenamed("node", "label")
    return stored(groups.join(found, "label", "left").select("node", F.coalesce("component", "label").alias("label")))


def _linked(lookup: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``groups`` with those joined that hold similar nodes, found by the tree search in blocks of a common shingle.

    Most pairs need no look once others have joined their groups.  So each
    turn takes a share of all pairs, chosen by their hash: a few for each node of
    the largest block at first, then eight times as many.  Only pairs of
    different groups count, and a block whose nodes are all in one group is done.
    """
    low = 0.0
    while low < 1:
        labelled = lookup.join(groups, "node")
        mixed = labelled.groupBy("first").agg(
            F.min("label").alias("x"), F.max("label").alias("y"), F.sum("rest").alias("rest"), F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("p"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("q")).filter("x < y")
        # Of shingles that the same sets have, the earliest leaves the most of each set: the others find no more.
        mixed = stored(mixed.groupBy("members", "p", "q").agg(F.max_by("first", F.struct("rest", "first")).alias("first")))
        largest = mixed.agg(F.max("members")).first()[0]
        if largest is None:
            break
        high = min(1.0, max(8 * low, PARTNERS / largest))
        parts = F.ceil(F.col("size") / BLOCK).cast("int")
        blocks = labelled.join(mixed.select("first"), "first", "left_semi").withColumn("part", F.pmod(F.hash("node"), parts)).withColumn(
            "other", F.explode(F.sequence(F.lit(0), parts - 1)))
        blocks = blocks.select("first", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "n", "rest", "label")
        blocks = blocks.join(sets.select("node", "counts"), "node").repartition("first", "low", "high").sortWithinPartitions("first", "low", "high")
        pairs = stored(blocks.mapInArrow(lambda b, low=low, high=high: _search(b, percent, low, high), "a long, b long").distinct())
        groups = _joined(groups, _verified(pairs, sets, percent))
        low = high
    return groups


def _first() -> Column:
    """The row with the least ``doc_id`` of a group, null ones last; ``tag`` decides between texts that share it."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tag"))


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``doc_id, tag, n, kept`` of every document; ``kept`` is the first row (``doc_id, tag``) of its group of linked documents.

    Documents with equal sets are one node.  A node can only be linked if that
    share of its shingles occurs elsewhere, which half of them show; few nodes are
    left after that test.  They are looked up by their rarest shingles.  Each is first compared with
    one neighbour, which ties many copies together; then the tree search looks for
    pairs between different groups only, and those are compared a few at a time.
    """
    texts = docs.select("doc_id", "text", tag_of(F.col("text")).alias("tag"))
    known = stored(texts.mapInArrow(lambda b: _sizes(b, width), "doc_id long, tag long, n long, low long, node long"))
    total = known.agg(F.sum("low")).first()[0] or 0
    bits = min(max(4, int(np.ceil(np.log2(total / BUCKET + 1)))), SLOT_BITS)
    packed = texts.select("text").mapInArrow(lambda b: _buckets(b, width, bits), PACKED)
    shared = stored(packed.groupBy("bucket").applyInArrow(lambda t: _shared(t, bits), "bucket int, node long, shared long, most binary"))
    frequency = np.zeros((1 << bits, 1 << (SLOT_BITS - bits)), np.uint8)
    for row in shared.filter("node is null").select("bucket", "most").collect():  # 2 ** SLOT_BITS bytes in all
        frequency[row.bucket] = np.frombuffer(row.most, np.uint8)
    frequency = frequency.ravel()
    # Documents with equal sets report the same shingles once each; the mean undoes that.
    nodes = stored(known.filter("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.first("low").alias("low"), _first().alias("first"), F.count("*").alias("copies")))
    shared = shared.filter("node is not null").groupBy("node").agg(F.sum("shared").alias("shared"))
    missed = F.floor((100 - percent) * F.col("n") / 100)
    near = stored(nodes.join(shared, "node", "left").filter(
        F.coalesce("shared", F.lit(0)) >= (F.col("low") - missed) * F.col("copies")).select("node", "first.doc_id", "first.tag"))

    wanted = broadcast_if_small(near.select(F.col("doc_id").alias("of"), F.col("tag").alias("its"), "node"))
    sets = stored(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("its"))).select("text", "node").mapInArrow(
        lambda b: _sets(b, width, percent, frequency), "node long, n long, shingles binary, counts binary, first array<long>").dropDuplicates(["node"]))
    lookup = sets.select("node", "n", F.posexplode("first").alias("place", "first")).withColumn("rest", F.col("n") - F.col("place"))
    hubs = stored(lookup.groupBy("first").agg(
        F.min("node").alias("b"), F.min("n").alias("least"), F.count("*").alias("size")).filter("size > 1"))
    # A set too far through its shingles shares too few of the rest even with the smallest set here.
    enough = (100 + percent) * F.col("rest") >= percent * (F.col("n") + F.col("least"))
    lookup = stored(lookup.join(hubs, "first").filter(enough).select("first", "node", "n", "rest", "b", "size"))
    votes = lookup.filter("node > b").groupBy(F.col("node").alias("a"), "b").count()
    best = stored(votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    groups = stored(sets.select("node", F.col("node").alias("label")))
    found = components(_verified(best, sets, percent))
    groups = stored(groups.join(found, "node", "left").select("node", F.coalesce("component", "label").alias("label")))

    groups = _linked(lookup.drop("b"), sets, groups, percent)

    member = stored(nodes.join(groups, "node", "left").select("node", "first", F.coalesce("label", "node").alias("whole")))
    least = stored(member.groupBy("whole").agg(F.min("first").alias("kept")))
    final = stored(member.join(least, "whole").select("node", "kept"))
    return known.join(final, "node", "left").select("doc_id", "tag", "n", "kept")


def near_copies(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (``doc_id, text``).

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the least
    ``doc_id`` that links reach.  Texts without words, and null ones, are linked
    with nothing.  Repeated rows stay repeated.
    """
    return _grouped(docs, percent, width).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("kept.doc_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``docs`` with one row of every group of linked documents: that with the least ``doc_id``, null ones last.

    Texts are told apart even if they share a ``doc_id`` or have none.  Of
    repeated rows one stays too.  Documents without words all stay.
    """
    found = stored(_grouped(docs, percent, width).filter("n > 0").groupBy("doc_id", "tag").agg(
        F.count("*").alias("times"), F.first("kept").alias("kept")))
    first = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("tag") == F.col("kept.tag"))
    row = F.col("doc_id").alias("_of"), F.col("tag").alias("_tag")
    gone, repeated = (broadcast_if_small(stored(found.filter(which).select(*row))) for which in (~first, first & (F.col("times") > 1)))
    same = F.col("doc_id").eqNullSafe(F.col("_of")) & (tag_of(F.col("text")) == F.col("_tag"))
    kept = docs.join(gone, same, "left_anti")
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").union(once)
