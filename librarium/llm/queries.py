"""Each operator applied to a whole table of a folder; every function takes ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.llm import contamination as passages
from librarium.llm import divergence, exact_copies, hosts, language, lines
from librarium.llm import manifest as merkle
from librarium.llm import mixing
from librarium.llm import near_copies as copies
from librarium.llm import pseudo_likelihood, repeats, tokens, vector_search
from librarium.session import scratch_path

#: Which sites' pages to take; a rule fits its host and all subdomains, if the path starts alike.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    sizes = mixing.document_sizes(table(spark, folder, "documents"))
    taken = mixing.take_counts(sizes, mixing.source_rates(sizes))
    return taken.select("doc_id", "size", "_mix.source_size", "_mix.target",
                        (F.col("size") * F.col("_mix.copies")).cast("long").alias("taken"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by URL rules and else by the trust its host gets from linked hosts."""
    return hosts.judge_pages(table(spark, folder, "pages"), URL_RULES)


def token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Tokens of each document and whether they exceed the context length.

    Give a lasting shared ``cache_path`` to reuse counts in later runs; without one, a new cache is begun.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokens.count_tokens(table(spark, folder, "documents"), tokenizer_file,
                                 cache_path or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document has and loses, and the digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = lines.with_bitmaps(docs, lines.repeated_line_bitmaps(docs))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return kept.select(docs["doc_id"], (breaks + 1).cast("long").alias("n_lines"),
                       F.coalesce("_lines.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                       F.sha2(lines.keep_lines("text", "_lines.keep"), 256).alias("kept_sha256"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and which items they come from."""
    found = passages.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        passages.is_contaminated().alias("contaminated"))


def held_out() -> Column:
    """The quarter of the documents that language models are tested on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return copies.near_copies(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product of every fiftieth embedding."""
    points = vector_search.whole_vectors(table(spark, folder, "embeddings"))
    return vector_search.search(points, points.filter("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words are predicted from both sides by a network trained on all documents."""
    docs = table(spark, folder, "documents")
    words = pseudo_likelihood.vocabulary(docs)
    return pseudo_likelihood.score(docs, words, pseudo_likelihood.train(docs, words))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with another one."""
    return repeats.repeated_passages(table(spark, folder, "documents")).select("doc_id", "start", "stop", "other")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest and proof of every document, and whether they still lead to the dataset's root.

    Every seventh document or so is checked with a changed ``n_chars``, which the proof must tell.
    """
    row = lambda n_chars: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = table(spark, folder, "documents").select(
        "doc_id", "lang", row(F.col("n_chars")).alias("leaf"), F.when(chosen, row(F.col("n_chars") + 1)).alias("changed"))
    found = merkle.manifest(leaves).withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its most typical words."""
    return divergence.source_divergences(table(spark, folder, "documents"))
