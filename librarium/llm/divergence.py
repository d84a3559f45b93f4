"""How far the sources of each language differ in the words they use.

Every task folds whole documents into stripes: for each term, the number of
documents that hold it and its count in each source.  When a task holds many
terms, it passes its stripes on and begins anew.  Stripes of the same term are
merged after one shuffle, and each merged stripe gives its part of every
divergence at once.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from librarium.llm.storage import stored

#: Everything but ASCII letters and non-ASCII characters becomes a space, and A-Z become a-z.
LETTERS = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))
#: Bytes of a text split at once.
PIECE = 1 << 22
#: Counts a task holds before it passes its stripes on.
HELD = 500_000
SCALE_STEPS, STEP = 3, 1000  # shares are in units of 1 / STEP ** SCALE_STEPS

STRIPE = "lang int, term binary, docs long, sources array<int>, counts array<long>"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece at a time."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _stripe_rows(lang: pa.Array, terms: pa.Array, docs: np.ndarray, row: np.ndarray, source: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Stripes from entries (``row, source, count``) sorted by row."""
    ends = np.searchsorted(row, np.arange(len(docs) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((source, pa.int32()), (count, pa.int64()))]
    return pa.RecordBatch.from_arrays([lang, terms, pa.array(docs, pa.int64()), *lists], ["lang", "term", "docs", "sources", "counts"])


def _stripes(batches: Iterator[pa.RecordBatch], numbers: dict[tuple[str, str], tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    docs, counts, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows():
        for lang, having in docs.items():
            place = dict(zip(having, range(len(having))))
            found = [(source, c) for (of, source), c in counts.items() if of == lang]
            row = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for _, c in found])
            source = np.concatenate([np.full(len(c), s, np.int32) for s, c in found])
            count = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for _, c in found])
            order = np.argsort(row, kind="stable")
            yield _stripe_rows(pa.array([lang] * len(having), pa.int32()), pa.array(list(having), pa.binary()),
                               np.fromiter(having.values(), np.int64, len(having)), row[order], source[order], count[order])

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c) for c in ("text", "lang", "source"))):
            lang, source = numbers[lang.as_py(), source.as_py()]
            own, seen = counts[lang, source], set()
            before = len(own) + len(docs[lang])
            for terms in _terms(text.as_buffer().to_pybytes()):
                own.update(terms)
                seen.update(terms)
            docs[lang].update(seen)
            held += len(own) + len(docs[lang]) - before
            if held >= HELD:
                yield from rows()
                docs.clear()
                counts.clear()
                held = 0
    yield from rows()


def _merged(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Adds up stripes sorted by language and term, and passes on terms of at least ``min_docs`` documents."""
    def summed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        lang, term = table.column("lang"), table.column("term")
        new = np.r_[True, pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy()]
        first, which = np.flatnonzero(new), np.cumsum(new) - 1
        row = np.repeat(which, pc.list_value_length(table.column("sources")).to_numpy())
        source, count = (pc.list_flatten(table.column(c)).to_numpy() for c in ("sources", "counts"))
        order = np.lexsort((source, row))
        row, source, count = row[order], source[order], count[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(source) != 0)]) if len(row) else np.empty(0, int)
        take = lambda column: column.take(pa.array(first)).combine_chunks()
        return _stripe_rows(take(lang), take(term), np.add.reduceat(table.column("docs").to_numpy(), first),
                            row[starts], source[starts], np.add.reduceat(count, starts) if len(starts) else count)

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        done = summed(pa.concat_tables([rest, table.cast(rest.schema)]) if rest is not None else table)
        rest = pa.Table.from_batches([done.slice(len(done) - 1)])  # may go on in the next batch
        yield (ready := done.slice(0, len(done) - 1)).filter(pc.greater_equal(ready.column("docs"), min_docs))
    if rest is not None:
        yield from rest.filter(pc.greater_equal(rest.column("docs"), min_docs)).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / totals)``, by long division, so that no number leaves 64 bits."""
    rest = counts + 1
    out = np.zeros_like(rest)
    for _ in range(SCALE_STEPS):
        rest = rest * STEP
        out = out * STEP + rest // totals
        rest = rest % totals
    return out + 1


def _divergences(batches: Iterator[pa.RecordBatch], sizes: dict, top: int) -> Iterator[pa.RecordBatch]:
    """Each pair's sum over the task's terms, and the task's ``top`` terms of each source.

    ``sizes`` has by language number its name, its sources, their numbers of words and the number of terms.
    """
    pairs = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (_, names, _, _) in sizes.items()}
    best = defaultdict(list)
    for batch in batches:
        langs = batch.column("lang").to_numpy()
        for lang in np.unique(langs):
            part = batch.filter(pa.array(langs == lang))
            _, names, words, n_terms = sizes[int(lang)]
            count = np.zeros((len(part), len(names)), np.int64)
            row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("sources")).to_numpy())
            count[row, pc.list_flatten(part.column("sources")).to_numpy()] = pc.list_flatten(part.column("counts")).to_numpy()
            own = shares(count, words + n_terms)
            every = shares(count.sum(1), words.sum() + n_terms)
            terms = part.column("term")
            for s in range(len(names)):
                p = own[:, s]
                pairs[int(lang)][s] += ((p[:, None] - own) ** 2 // own).sum(0)
                found = np.flatnonzero((count[:, s] > 0) & (p > every))
                value = (p[found] - every[found]) ** 2 // every[found]
                if len(value) > top:
                    high = value >= np.partition(value, -top)[-top]
                    found, value = found[high], value[high]
                best[int(lang), s] = heapq.nsmallest(top, best[int(lang), s] + list(zip((-value).tolist(), terms.take(pa.array(found)).to_pylist())))
    rows = [(sizes[lang][0], sizes[lang][1][s], "term", term.decode(), -value) for (lang, s), found in best.items() for value, term in found]
    rows += [(name, names[a], "pair", names[b], int(pairs[lang][a, b]))
             for lang, (name, names, _, _) in sizes.items() for a in range(len(names)) for b in range(len(names)) if a != b and pairs[lang][a, b]]
    kinds = [pa.string()] * 4 + [pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                     ["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs`` (``text, lang, source``).

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; those in
    at least ``min_docs`` documents of their language count.  A term's share of a
    source is smoothed by one occurrence and written in billionths, and shares
    p and q diverge by (p - q)**2 / q, all in whole numbers.  Rows of part
    ``pair`` compare the source with each other one of its language over all
    terms.  Those of part ``term`` are the ``top`` terms that it uses more than the language does.

    Nulls count as empty text; sources without terms take part; an empty
    table gives no rows.  The result has a row for every two sources of a language, and
    each task holds as many numbers, so sources are meant to be kinds of origin, not single sites.
    """
    text, lang, source = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    groups = stored(docs.select(lang, source).distinct())
    by_lang = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():  # the sources' names alone
        by_lang[row.lang].append(row.source)
    numbers = {(name, s): (i, j) for i, (name, names) in enumerate(by_lang.items()) for j, s in enumerate(names)}

    stripes = docs.select(text, lang, source).mapInArrow(lambda b: _stripes(b, numbers), STRIPE)
    stripes = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
    merged = stored(stripes.mapInArrow(lambda b: _merged(b, min_docs), STRIPE))
    words = {(r.lang, r.source): r.n for r in merged.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy(
        "lang", F.col("sources").alias("source")).agg(F.sum("counts").alias("n")).collect()}
    n_terms = {r.lang: r["count"] for r in merged.groupBy("lang").count().collect()}
    sizes = {i: (name, names, np.array([words.get((i, j), 0) for j in range(len(names))], np.int64), n_terms.get(i, 0))
             for i, (name, names) in enumerate(by_lang.items())}

    found = merged.mapInArrow(lambda b: _divergences(b, sizes, top), "lang string, source string, part string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").filter("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = found.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # In two steps, so that no task ranks the best terms of all tasks at once.
    group = ["lang", "source", "part"]
    order = [F.col("value").desc(), F.col("item")]
    within = (F.col("part") == "pair") | (F.col("rank") <= top)
    some = Window.partitionBy(*group, F.pmod(F.hash("item"), F.lit(64))).orderBy(*order)
    ranked = values.withColumn("rank", F.row_number().over(some)).filter(within)
    return ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(within)
