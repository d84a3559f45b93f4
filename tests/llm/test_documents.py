"""The text operators against plain Python on a table with nulls, empty texts and repeated rows."""

import os

import pytest
from pyspark.sql import functions as F

from librarium.llm import contamination, language, lines, mixing, queries, tokens
from tests.llm import brute

# Texts made up for the test: repeated lines, odd white space, a capital beyond A-Z, nulls, repeated and missing ids.
COMMON = "A line that many documents share"
ODD = [(1, f"one\n{COMMON}\n two "), (2, f"\t{COMMON.upper()} \nx"), (3, f"{COMMON}\n{COMMON}"), (4, None), (5, ""),
       (6, "É" * 19 + "\né"), (7, "é" * 20), (8, "é" * 20), (9, "é" * 20 + "\r\n\n"), (9, "é" * 20 + "\r\n\n"), (10, "word " * 9000)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(spark, tables):
    docs = spark.read.parquet(f"{tables['odd']}/documents.parquet")
    return docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_lines_match_plain_python(spark, tables, odd):
    assert rows(queries.line_dedup(spark, tables["odd"])) == sorted(brute.deduplicated_lines(odd[1]), key=str)


def test_lines_of_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, keep string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.line_dedup(spark, str(tmp_path))) == sorted(brute.deduplicated_lines(ODD), key=str)
    out = lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == len(ODD)
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()}[1] == ("one\n two ", 9)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_contamination_matches_plain_python(spark, tables, odd):
    items = [tuple(r) for r in spark.read.parquet(f"{tables['odd']}/benchmark.parquet").select("item_id", "text").collect()]
    assert rows(queries.contamination(spark, tables["odd"])) == sorted(brute.contaminated(odd[1], items), key=str)


def test_contamination_of_odd_rows(spark):
    # Made-up items: short, empty, null and repeated ones.
    words = " ".join(f"w{i}" for i in range(20))
    items = [(1, words), (2, "Only-four short words"), (3, None), (4, "..."), (5, "é"), (5, "é"), (10, words.upper())]
    docs = [(1, f"a b {words} c"), (2, "only four\nSHORT words!"), (3, None), (4, ""), (5, "É é"), (5, "É é"), (6, "w1 w2 w3 " * 50),
            (7, f"{words} " + "x " * 380), (8, f"{words} " + "x " * 381)]
    found = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    found = found.select("doc_id", "n_words", "n_hit", F.size("item_ids"), F.sha2(F.array_join("item_ids", ","), 256),
                         contamination.is_contaminated())
    assert rows(found) == sorted(brute.contaminated(docs, items), key=str)
    none = spark.createDataFrame([], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("part", F.lit(1))
    assert contamination.drop_contaminated(table, none).count() == len(docs)
    kept = contamination.drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {3, 4, 6, 8}


def test_token_counts_come_from_the_library_and_the_cache(spark, odd, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    extra = [(-1, "It's <|endoftext|> x<|startoftext|>y 12 ΟΔΟΣ e\u0301 a\u00a0b\u2003c \u0301d"), (None, "no id")]
    texts = odd[1] + extra + extra
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = sorted([(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts], key=str)
    for _ in range(2):
        assert rows(tokens.count_tokens(docs, file, scratch)) == want
        stored = spark.read.parquet(scratch)
        assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for _, t in texts})
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert {r.n_tokens for r in tokens.count_tokens(docs.filter("text = 'no id'"), pieces, scratch).collect()} == {2}


def test_mix_meets_the_targets(spark, tables):
    taken = queries.mix_sources(spark, tables["sf0.01"]).toPandas()
    again = queries.mix_sources(spark, tables["sf0.01"]).toPandas()
    assert taken.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (taken.taken <= 3 * taken["size"]).all()
    by = taken.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert (abs(by.target - by.taken) <= by.most).all()
    assert by.target.sum() == pytest.approx(taken["size"].sum())


def test_mix_targets_of_odd_sources(spark):
    docs = spark.createDataFrame([(i, s, "w " * n, 0) for i, (s, n) in enumerate(
        [("b", 10), ("b", 10), ("a", 100), (None, 30), ("c", 0), (None, 10), ("é", 240)])] + [(None, "a", None, 0)],
        "doc_id long, source string, text string, size int")
    sizes = mixing.document_sizes(docs)
    targets = {r.source: (r.source_size, round(r.target, 6)) for r in mixing.source_rates(sizes).collect()}
    # Weights a 5, b 2, c 1, é 5, null 2: c cannot take anything, and the others share 400 words by 5, 2, 5, 2.
    assert targets == {"a": (100, 142.857143), "b": (20, 57.142857), "c": (0, 0.0), "é": (240, 142.857143), None: (40, 57.142857)}
    out = mixing.mix(docs)
    assert out.columns == docs.columns and out.filter("source = 'é' or source = 'b'").count() > 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_language_of_the_held_out_quarter(spark, tables):
    folder = tables["sf0.01"]
    found = queries.language_id(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").toPandas()
    tested = found[found.held_out]
    assert len(tested) > 100 and (tested.lang == tested.lang_pred).mean() > 0.98
    assert found.accepted.mean() > 0.98 and found.score.between(0, 1).all()


def test_language_of_odd_rows(spark):
    texts = [(1, "alpha beta", "x"), (2, "γάμμα δέλτα", "y"), (3, "12 !", "x"), (4, None, "y"), (5, "a", None), (6, "", "x")]
    docs = spark.createDataFrame(texts * 8, "doc_id long, text string, lang string")
    model = language.fit(docs)
    found = {i: model.predict(t)[0] for i, t, _ in texts}
    assert (found[1], found[2], found[3], found[4], found[6]) == ("x", "y", "und", "und", "und")
    assert found[5] in ("x", "y")
    assert language.fit(docs.limit(0)).predict("text") == ("und", 0.0, False)
    assert language.keep_known_languages(docs, docs).columns == docs.columns


def test_a_corpus_without_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, "alpha", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.keep_known_languages(docs, docs).count() == 2


def test_number_signs_are_no_letters():
    assert not language.has_letter("½ ② ² 12 _!") and language.has_letter("½ ß")


def test_passages_across_pieces_of_a_very_long_text(spark):
    words = [f"w{i}" for i in range(1_000_000)]  # made up for the test
    items = [(1, " ".join(words[contamination.PIECE - 6 : contamination.PIECE + 7])), (2, " ".join(words[-13:])), (3, "w5")]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).first()
    assert (found.n_words, found.n_hit, found.item_ids) == (1_000_000, 27, ["1", "2", "3"])


def test_passages_of_words_that_end_in_a_capital_sigma(spark):
    passage = ".".join(f"{a}ΟΣ" for a in "ΑΒΓΔΕΖΗΘΙΚΛΜΝ")  # made up for the test
    docs = spark.createDataFrame([(1, f"one two {passage}.Ω end")], "doc_id long, text string")
    items = spark.createDataFrame([("x", passage)], "item_id string, text string")
    assert contamination.contamination(docs, items).first().n_hit == 13


def test_counting_by_word_gives_the_same():
    """A small vocabulary, made up for the test, behind a splitter that drops white space."""
    import json

    import pyarrow as pa

    letters = [chr(c) for c in range(0x100, 0x144)] + [chr(c) for c in range(0x21, 0x7F)] + [chr(c) for c in range(0xA1, 0x100) if c != 0xAD]
    vocabulary = {c: i for i, c in enumerate([*letters, "an", "and", "<|end|>"])}
    splitter = {"type": "Split", "pattern": {"Regex": r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    special = {"id": vocabulary["<|end|>"], "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    model = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [special], "normalizer": None, "post_processor": None, "decoder": None,
             "pre_tokenizer": {"type": "Sequence", "pretokenizers": [splitter, level]},
             "model": {"type": "BPE", "vocab": vocabulary, "merges": ["a n", "an d"]}}
    texts = ["and an and", "", " \t\n", "it's 12 and and<|end|>and <|end|> an d", "́and ́ é \x1c and", "and" * 5000]

    def counted(model):
        data = json.dumps(model).encode()
        batch = pa.RecordBatch.from_arrays([pa.array([b""] * len(texts)), pa.array(texts)], ["digest", "text"])
        return tokens._drops_white_space(data, ".json"), next(tokens._count(iter([batch]), data, ".json")).column(1).to_pylist()

    by_word, found = counted(model)
    whole = tokens._encoder(json.dumps(model).encode(), ".json")(texts)
    assert by_word and found == whole and found[0] == 3
    splitter["pattern"] = {"Regex": r"\s?[\p{L}]+|[^\s\p{L}]+"}  # keeps white space
    assert not counted(model)[0]
