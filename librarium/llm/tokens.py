"""Token counts through a cache keyed by the digests of a text and of the tokenizer."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.session import materialize

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def _encoder(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens with the library that the file belongs to, without added tokens."""
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _drops_white_space(model: bytes, kind: str) -> bool:
    """Whether the tokenizer splits at white space and drops it, so that words can be counted one by one."""
    if kind == ".model":
        return False
    import json

    parts = json.loads(model)
    first = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    if (first.get("type"), first.get("behavior"), first.get("invert")) != ("Split", "Removed", True) or not pattern:
        return False
    # What the pattern matches is kept.  Letters, digits and "all but white space and ..." never hold white space.
    may_keep = re.search(r"\\(?!p\{[LN]\})|[.^$\s]|\(\?", pattern.replace(r"[^\s", "["))
    before = parts.get("normalizer") or {}
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    plain = all(step == spaces or step.get("type") in (None, "NFC", "Lowercase") for step in before.get("normalizers", [before]))
    return plain and not may_keep and not any(re.search(r"\s", t["content"]) for t in parts.get("added_tokens") or [])


def _count(batches: Iterator[pa.RecordBatch], model: bytes, kind: str) -> Iterator[pa.RecordBatch]:
    encode, by_word = _encoder(model, kind), _drops_white_space(model, kind)
    known: dict[bytes, int] = {}
    for batch in batches:
        counts = []
        for text in batch.column("text"):
            text = text.as_py()
            if not by_word:
                counts += encode([text])
                continue
            words = text.encode().split()
            if new := list(set(words).difference(known)):
                known.update(zip(new, encode([w.decode() for w in new])))
            counts.append(sum(map(known.__getitem__, words)))
            if len(known) > REMEMBERED:
                known.clear()
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document (``doc_id, text``; null text: empty).

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` or a ``sentencepiece``
    ``.model``; its bytes travel with the tasks.  Counts are kept as Parquet in
    ``cache_path``, a folder all executors share, under the SHA-256 digests of
    the text and of the tokenizer file.  Only texts the cache lacks are encoded, each
    distinct one once, and appended to it.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    model, kind = Path(tokenizer_file).read_bytes(), Path(tokenizer_file).suffix
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    sizes = materialize(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))

    schema = "digest binary, n_tokens long, tokenizer string"
    spark.createDataFrame([], schema).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    stored = lambda: spark.read.schema(schema).parquet(cache_path).filter(F.col("tokenizer") == version).select("digest", "n_tokens")
    # One document stands for each missing text.  Joining on both columns spreads the copies of a common text.
    # Where that document's row is repeated, it is counted again but stored once.
    chosen = sizes.join(stored(), "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("chosen"))
    missing = texts.join(chosen.withColumnRenamed("digest", "of"),
                         (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    broadcast = spark.sparkContext.broadcast(model)
    counted = missing.select("digest", "text").mapInArrow(
        lambda batches: _count(batches, broadcast.value, kind), "digest binary, n_tokens long").dropDuplicates(["digest"])
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    # Two runs at once may have stored the same text; storing the distinct rows lets the join split a common digest.
    counts = materialize(stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
