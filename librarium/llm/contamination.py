"""Finding benchmark passages in documents with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.llm.storage import broadcast_if_small
from librarium.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a text that are scanned in one row.
PIECE = 4096
#: Everything between words: ASCII but for digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, BREAK), "")


def _grams(words: Column, size: int, step: int) -> Column:
    """Every ``step``-th run of ``size`` words, with its position."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size, F.lit(step)),
        lambda i: F.struct(i.alias("at"), F.slice(words, i + 1, F.lit(size)).alias("gram"))))


def _hashes(words: Column, size: int, step: int) -> Column:
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size, F.lit(step)),
        lambda i: F.xxhash64(F.lit(size), F.slice(words, i + 1, F.lit(size)))))


def benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``item_id, size, gram``: every run of ``width`` words of each item, or all words of a shorter one."""
    items = benchmark.select("item_id", _words(F.translate("text", UPPER, LOWER)).alias("words")).filter("size(words) > 0")
    size = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return items.select("item_id", size.alias("size"), "words", F.explode(starts).alias("start")).select(
        "item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("gram")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id, tag, n_words, n_hit, item_ids`` of every document (``doc_id, text``).

    Words are runs of letters and digits, A-Z lower-cased, or of any other
    non-ASCII characters.  A document word is hit when it lies inside an
    occurrence of a benchmark window.  ``tag`` tells apart documents that
    share a ``doc_id``; repeated rows stay repeated.  Null texts have no words.

    An occurrence of a window of n words holds a whole run of about n / 2 words
    that starts at a multiple of its length.  Only those runs of a document are
    hashed and looked up; documents with a match are then scanned at every position.
    """
    windows = materialize(benchmark_windows(benchmark, width))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most ``width`` numbers
    halves = sorted({(n + 1) // 2 for n in sizes})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tagged = texts.withColumn("tag", F.xxhash64("text"))
    # Not lower(): how it writes a capital sigma depends on what follows the word.
    scanned = tagged.select("doc_id", "tag", _words(F.translate("text", UPPER, LOWER)).alias("words"))
    counts = scanned.select("doc_id", "tag", F.size("words").cast("long").alias("n_words"))
    if not sizes:
        return counts.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    half = F.lit(None).cast("int")
    for n in sizes:
        half = F.when(F.col("size") == n, (n + 1) // 2).otherwise(half)
    parts = windows.select("gram", half.alias("half")).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("gram") - F.col("half") + 1),
        lambda i: F.xxhash64(F.col("half"), F.slice("gram", i, F.col("half"))))).alias("part")).distinct()
    parts = broadcast_if_small(materialize(parts))
    looked = F.flatten(F.array_compact(F.array(*[_hashes(F.col("words"), n, n) for n in halves])))
    candidates = materialize(scanned.select("doc_id", "tag", F.explode(looked).alias("part")).join(parts, "part").select(
        "doc_id", "tag").distinct())
    near = broadcast_if_small(candidates.withColumnsRenamed({"doc_id": "of", "tag": "its"}))
    exact = tagged.join(near, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("its")), "left_semi")
    exact = exact.select("doc_id", "tag", _words(F.translate("text", UPPER, LOWER)).alias("words"))
    # Long texts go piece by piece; each piece has the words that a window at its end needs.
    pieces = exact.select("doc_id", "tag", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE)),
        lambda i: F.struct(i.alias("from"), F.slice("words", i + 1, F.lit(PIECE + width - 1)).alias("words")))).alias("piece"))
    every = F.flatten(F.array_compact(F.array(*[_grams(F.col("piece.words"), n, 1) for n in sizes])))
    wanted = broadcast_if_small(windows)
    found = pieces.select("doc_id", "tag", "piece.from", F.inline(every)).withColumn("at", F.col("at") + F.col("from")).join(wanted, "gram")
    covered = F.flatten(F.transform(F.collect_set(F.struct("at", "size")),
                                    lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1)))
    hits = found.groupBy("doc_id", "tag").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    side = broadcast_if_small(materialize(hits).withColumnsRenamed({"doc_id": "of", "tag": "its"}))
    joined = counts.join(side, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tag") == F.col("its")), "left")
    return joined.select("doc_id", "tag", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                         F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(share: float = 0.05) -> Column:
    """At least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` without the documents of which benchmark passages make up a twentieth or more."""
    bad = materialize(contamination(docs, benchmark, width).filter(is_contaminated()).select(
        F.col("doc_id").alias("_of"), F.col("tag").alias("_tag")).distinct())
    same = docs["doc_id"].eqNullSafe(F.col("_of")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_tag"))
    return docs.join(broadcast_if_small(bad), same, "left_anti")
