"""Scoring documents by how well every word is predicted from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.llm.shingles import U, word_hashes
from librarium.llm.storage import stored
from librarium.session import materialize

#: A word's class is one of the members of one of the groups; both are powers of two.
MEMBER_BITS = 6
GROUPS = MEMBERS = 1 << MEMBER_BITS
CLASSES = GROUPS * MEMBERS
#: Classes that the less frequent words share; each of the most frequent words has one of its own.
SHARED = 1024
FREQUENT = CLASSES - SHARED
#: How far a step of the first round moves the weights.
RATE = 1.0
#: Embeddings move faster than other weights by this factor, as a step sees few of them.
WORD_RATE = 8
#: Words whose counts every task holds, at most; the counts of all others are joined.
KNOWN = 1 << 18
#: Where the words of the window stand; the word itself is masked.
WINDOW = (-2, -1, 1, 2)
#: Blanks before, between and after the texts of a run, so that no window reaches into another text.
GAP = max(WINDOW)
#: Places a training step looks at, and places scored at once.
STEP, ROWS = 512, 1 << 11
#: Distinct words a task gathers before it passes their counts on.
GATHERED = 1 << 21


@dataclass
class Vocabulary:
    """Hashes of the frequent words, sorted, with their classes, and how often every word occurs.

    ``counts`` (``word, n``) has all words; ``known`` holds the sorted hashes of
    the more common ones and ``log_counts`` their counts.  ``log_totals`` are the
    occurrences of all words that share a class, and one more for words never seen.
    """

    hashes: np.ndarray
    classes: np.ndarray
    known: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray
    counts: DataFrame | None

    def __getstate__(self) -> dict:
        """Tasks get the arrays only."""
        return self.__dict__ | {"counts": None}

    def of(self, words: np.ndarray) -> np.ndarray:
        found = FREQUENT + (words & U(SHARED - 1)).astype(np.int32)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == words, self.classes[at], found)
        return found

    def shares(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log of each word's share of its class, and which words still lack the log of their count."""
        out, shared = -self.log_totals[classes], classes >= FREQUENT
        if not len(self.known):
            return out, shared
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        found = self.known[at] == words
        return out + np.where(shared & found, self.log_counts[at], 0), shared & ~found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(np.empty(0, U), np.empty(0, np.int64))]

    def merged():
        words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(where, np.concatenate([n for _, n in held]), len(words)).astype(np.int64)

    def rows(words, counts):
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for _, hashes, _ in word_hashes(batch.column("text")):
            held.append(np.unique(hashes, return_counts=True))
        held = [merged()]
        if len(held[0][0]) > GATHERED:
            yield rows(*held[0])
            held = [(np.empty(0, U), np.empty(0, np.int64))]
    yield rows(*merged())


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Counts every word of every document; the more common ones and a number for each shared class come back."""
    counts = materialize(docs.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    hashes = top.word.to_numpy(np.int64).view(U)
    order = np.argsort(hashes)
    shared = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("part")).agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(SHARED)
    totals[shared.part.to_numpy(int)] = shared.n
    np.subtract.at(totals, (hashes & U(SHARED - 1)).astype(int), top.n.to_numpy(float))
    # Counts by their size, in steps of a few hundredths: the least size from which on a task can hold them all.
    level = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    held = sizes.level[sizes["count"].cumsum() <= KNOWN]
    known = counts.filter(level >= int(held.min())).toPandas() if len(held) else top[:0]
    known = known.assign(word=known.word.to_numpy(np.int64).view(U)).sort_values("word")
    return Vocabulary(hashes[order], order.astype(np.int32), known.word.to_numpy(), np.log(known.n.to_numpy(float)),
                      np.r_[np.zeros(FREQUENT), np.log(totals + 1)], counts)


class Network:
    """Predicts the class of a masked word from the words of its window: first the group, then the member of that group.

    The embeddings of the window's words, each weighed by its place, are summed and bent.  Both softmax layers
    read the sum; for the members, the group has its own gates and biases.
    """

    def __init__(self, width: int = 24, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda mean, spread, *shape: random.normal(mean, spread, shape).astype(np.float32)
        self.parts = {
            "words": draw(0, 0.1, CLASSES + 1, width),
            "places": draw(1, 0.5, len(WINDOW), width),
            "groups": draw(0, 0.1, width, GROUPS),
            "group_bias": np.zeros(GROUPS, np.float32),
            "gates": draw(1, 0.5, GROUPS, width),
            "members": draw(0, 0.1, width, MEMBERS),
            "member_bias": np.zeros((GROUPS, MEMBERS), np.float32),
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts.values()])

    def load(self, values: np.ndarray) -> Network:
        ends = np.cumsum([part.size for part in self.parts.values()])
        for (name, part), some in zip(self.parts.items(), np.split(values, ends[:-1])):
            self.parts[name] = some.reshape(part.shape).astype(np.float32)
        return self

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """The bent sum for every place but the outer ``GAP`` ones, given the embeddings of all."""
        n = len(around) - 2 * GAP
        return np.tanh(sum(around[GAP + at : GAP + at + n] * weights for at, weights in zip(WINDOW, self.parts["places"])))

    def layers(self, hidden: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of all groups, the gated sums, and scores of all members of the given group."""
        p = self.parts
        gated = hidden * p["gates"][group]
        return hidden @ p["groups"] + p["group_bias"], gated, gated @ p["members"] + p["member_bias"][group]

    def log_odds(self, run: np.ndarray) -> np.ndarray:
        """The log-probability of the class at every place of the run but the outer ``GAP`` ones; blanks have no meaning."""
        truth = run[GAP:-GAP] & (CLASSES - 1)
        group, member = truth >> MEMBER_BITS, truth & (MEMBERS - 1)
        groups, _, members = self.layers(self.hidden(self.parts["words"][run]), group)
        at = np.arange(len(truth))
        return groups[at, group] - _log_sum(groups) + members[at, member] - _log_sum(members)

    def step(self, run: np.ndarray, rate: float) -> None:
        """Moves all weights towards the words of the run, its outer ``GAP`` places excepted."""
        p, truth = self.parts, run[GAP:-GAP]
        real = (truth < CLASSES).astype(np.float32)
        truth = truth & (CLASSES - 1)
        group, member = truth >> MEMBER_BITS, truth & (MEMBERS - 1)
        around = p["words"][run]
        hidden = self.hidden(around)
        groups, gated, members = self.layers(hidden, group)
        at, rate = np.arange(len(truth)), np.float32(rate)
        for odds, true in ((groups, group), (members, member)):
            np.exp(np.minimum(odds, 80, out=odds), out=odds)
            odds *= (real / odds.sum(1))[:, None]
            odds[at, true] -= real
        chosen = np.zeros((len(truth), GROUPS), np.float32)
        chosen[at, group] = 1
        to_gated = members @ p["members"].T
        back = (groups @ p["groups"].T + to_gated * p["gates"][group]) * (1 - hidden**2)
        moved = np.zeros_like(around)
        steps = np.empty_like(p["places"])
        for k, place in enumerate(WINDOW):
            seen = slice(GAP + place, GAP + place + len(truth))
            moved[seen] += back * p["places"][k]
            steps[k] = np.einsum("ij,ij->j", back, around[seen])
        mean = rate / len(truth)
        p["groups"] -= mean * (hidden.T @ groups)
        p["group_bias"] -= mean * groups.sum(0)
        p["members"] -= mean * (gated.T @ members)
        p["member_bias"] -= mean * (chosen.T @ members)
        p["gates"] -= mean * (chosen.T @ (to_gated * hidden))
        p["places"] -= mean * steps
        width = moved.shape[1]
        cells = run[:, None] * width + np.arange(width)
        np.subtract.at(p["words"].reshape(-1), cells.ravel(), (WORD_RATE * mean * moved).ravel())


def _log_sum(scores: np.ndarray) -> np.ndarray:
    return np.log(np.exp(np.minimum(scores, 80)).sum(1))


def spaced(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of several texts in one run with blanks around each text, and where each word stands in it."""
    text = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    places = np.arange(len(classes)) + GAP * text
    run = np.full(len(classes) + GAP * len(bounds), CLASSES, np.int64)
    run[places] = classes
    return run, places


def _trained(batches: Iterator[pa.RecordBatch], words: Vocabulary, start: np.ndarray, share: int, turn: int, rate: float) -> Iterator[pa.RecordBatch]:
    """Trains on every ``share``-th stretch of the task's documents, beginning at ``turn``."""
    network, seen, random = Network().load(start), 0, np.random.default_rng(turn)
    for batch in batches:
        for _, hashes, bounds in word_hashes(batch.column("text")):
            run, _ = spaced(words.of(hashes), bounds)
            for at in random.permutation(np.arange(turn * STEP, len(run) - 2 * GAP, share * STEP)):
                network.step(run[at : at + STEP + 2 * GAP], rate)
                seen += STEP
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([network.flat().tobytes()])], ["n", "values"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0.0, None
    for batch in batches:
        for row in batch.to_pylist():
            values = row["n"] * np.frombuffer(row["values"], np.float32).astype(np.float64)
            n, total = n + row["n"], values if total is None else total + values
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([(total / n).astype(np.float32).tobytes()])], ["n", "values"])


def train(docs: DataFrame, words: Vocabulary, rounds: int = 3, share: int | None = None) -> Network:
    """Every round each task goes on from the common network over its own documents, and the results are averaged by words seen.

    All documents take part, with every ``share``-th stretch of ``STEP`` words as targets in each round.  By
    default the rounds share out the stretches, so that each word is a target once.
    """
    network, share = Network(), share or rounds
    for turn in range(rounds):
        start, rate = network.flat(), RATE / (1 + turn)
        trained = docs.select("text").mapInArrow(
            lambda b, s=start, t=turn, r=rate: _trained(b, words, s, share, t % share, r), "n double, values binary")
        # Eight tasks average the networks, and eight rows come back however many tasks there were.
        parts = trained.repartition(8).mapInArrow(_averaged, "n double, values binary").collect()
        if not parts:
            break
        network.load(sum(p.n * np.frombuffer(p["values"], np.float32).astype(np.float64) for p in parts) / sum(p.n for p in parts))
    return network


def _scored(batches: Iterator[pa.RecordBatch], words: Vocabulary, network: Network) -> Iterator[pa.RecordBatch]:
    """Scores of every document, and its distinct words whose counts are still to be added, with how often it has them."""
    for batch in batches:
        counts, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        rare, times = [], []
        for first, hashes, bounds in word_hashes(batch.column("text")):
            classes = words.of(hashes)
            run, places = spaced(classes, bounds)
            said, lacking = words.shares(hashes, classes)
            odds = [network.log_odds(run[i : i + ROWS + 2 * GAP]) for i in range(0, len(run) - 2 * GAP, ROWS)]
            if odds:
                said += np.concatenate(odds)[places - GAP]
            total = np.r_[0.0, np.cumsum(said)]
            rows = slice(first, first + len(bounds) - 1)
            counts[rows], sums[rows] = np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]
            for a, b in zip(bounds[:-1], bounds[1:]):
                found, n = np.unique(hashes[a:b][lacking[a:b]].view(np.int64), return_counts=True)
                rare.append(found)
                times.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), pa.array(sums), pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
            ["doc_id", "n_words", "said", "rare", "times"])


def score(docs: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document (``doc_id, text``).

    The log-likelihood sums, over all words, the log-probability of the word given its window: that of its class
    times the word's share of the occurrences of that class.  Words never counted have the share of a word seen once.
    Texts without words, and null ones, score 0 and have no mean.
    """
    scored = docs.select("doc_id", "text").mapInArrow(
        lambda b: _scored(b, words, network), "doc_id long, n_words long, said double, rare array<long>, times array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    # The log of a count of one is 0.
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    rare = rare.join(words.counts.filter("n > 1"), "word").groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("more"))
    found = scored.select("row", "doc_id", "n_words", "said").join(rare, "row", "left")
    return found.select("doc_id", "n_words", (F.col("said") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
