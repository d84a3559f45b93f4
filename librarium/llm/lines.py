"""Removing lines that repeat across documents, as one keep bitmap per document."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from librarium.llm.storage import broadcast_if_small
from librarium.session import materialize

WHITE = b" \t\n\v\f\r"
ROW = "key binary, doc_id long, tag long, n_lines int, positions array<int>"


def _keyed(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row for every distinct long line of a document, with its positions."""
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, tag, text in zip(*(batch.column(c) for c in ("doc_id", "tag", "text"))):
            lines = text.as_py().encode().split(b"\n")
            found = defaultdict(list)
            for i, line in enumerate(lines):
                if len(line) >= min_chars:
                    line = line.strip(WHITE).lower()
                    if len(line) >= 4 * min_chars or len(line.decode()) >= min_chars:
                        found[hashlib.blake2b(line, digest_size=16).digest()].append(i)
            rows += [(key, doc_id.as_py(), tag.as_py(), len(lines), at) for key, at in found.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["key", "doc_id", "tag", "n_lines", "positions"])


def _dropped(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Streams lines sorted by key, then largest document first, and passes on those to drop.

    The first document of a key keeps its lines.  The others wait until
    ``min_docs`` documents are seen, so at most a few rows are held.  A key that
    may go on in another partition brings its totals along.
    """
    key, first, last, seen, waiting = None, None, None, 0, []
    for batch in batches:
        dropped = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "tag", "n_lines", "positions", "total"))):
            if row[0] != key:
                key, first, last, seen, waiting = row[0], (row[1],), (row[1],), 1, []
                if row[5] is not None:
                    seen, first = row[5]["n_docs"], (row[5]["largest"],)
            elif (row[1],) != last:
                last, seen = (row[1],), seen + (row[5] is None)
            if (row[1],) != first:
                waiting.append(row[1:5])
            if seen >= min_docs and waiting:
                dropped += waiting
                waiting = []
        columns = list(zip(*dropped)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "tag", "n_lines", "positions"])


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, positions: pd.Series) -> pd.Series:
    def pack(n, lists):
        keep = np.ones(n, bool)
        keep[np.concatenate(list(lists))] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, lists) for n, lists in zip(n_lines, positions)], dtype=object)


@F.pandas_udf(StringType())
def keep_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of ``text`` whose bit is set in the compressed bitmap ``keep``; the text itself where that is null."""
    def kept(t, k):
        if k is None or t is None:
            return t
        lines = t.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8), count=len(lines))
        return "\n".join([lines[i] for i in np.flatnonzero(bits)])

    return pd.Series([kept(t, k) for t, k in zip(text, keep)], dtype=object)


def tag_of(text):
    """Tells apart documents that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``doc_id, tag, n_dropped, keep`` of every document that loses lines.

    Lines are equal when they are after white space at both ends is stripped
    and A-Z lower-cased.  Those of at least ``min_chars`` characters found in
    ``min_docs`` documents go from all but the document with the largest
    ``doc_id`` (a null one is smallest).  Rows with the same ``doc_id`` count as one document.
    Keys are range-partitioned together with their documents, so a very common
    line spreads over many tasks.
    """
    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tag", tag_of(F.col("text")))
    keyed = narrow.mapInArrow(lambda batches: _keyed(batches, min_chars), ROW)
    order = [F.col("key"), F.col("doc_id").desc_nulls_last()]
    ranged = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order))
    # The first and last key of a partition may go on in the next: two keys a partition at most.
    ends = ranged.groupBy(F.spark_partition_id()).agg(F.array(F.min("key"), F.max("key")).alias("keys"))
    ends = materialize(ends.select(F.explode("keys").alias("key")).distinct())
    totals = ranged.join(F.broadcast(ends), "key").groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key").agg(
        F.struct(F.count("*").alias("n_docs"), F.max("doc_id").alias("largest")).alias("total"))
    totalled = ranged.join(F.broadcast(materialize(totals)), "key", "left")
    dropped = totalled.mapInArrow(lambda batches: _dropped(batches, min_docs),
                                  "doc_id long, tag long, n_lines int, positions array<int>")
    lists = dropped.groupBy("doc_id", "tag", "n_lines").agg(F.collect_set("positions").alias("lists"))
    return lists.select("doc_id", "tag", F.size(F.flatten("lists")).cast("long").alias("n_dropped"),
                        _bitmap("n_lines", "lists").alias("keep"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_lines`` (``n_dropped, keep``), null where no line goes."""
    side = bitmaps.select(F.struct("doc_id", "tag", "n_dropped", "keep").alias("_lines"))
    return docs.join(side, docs["doc_id"].eqNullSafe(F.col("_lines.doc_id")) & (tag_of(docs["text"]) == F.col("_lines.tag")), "left")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that repeat across documents; all columns stay, ``n_chars`` follows the text.

    Null texts stay null; a document whose every line goes keeps an empty text.
    """
    kept = with_bitmaps(docs, repeated_line_bitmaps(docs, min_docs, min_chars))
    changes = {"text": keep_lines(docs["text"], F.col("_lines.keep"))}
    out = kept.withColumns(changes).drop("_lines")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
