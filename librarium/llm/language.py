"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Lengths in bytes of the subwords.
LENGTHS = (2, 3, 4)
#: Subwords hashed at once, so that a very long text needs no more memory than a short one.
PIECE = 1 << 16
DIGIT = re.compile(r"\d")
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether a character is a letter; number signs such as a half or a small two are none."""
    return any(map(str.isalpha, text))


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all byte n-grams of the whole text, A-Z lower-cased, piece by piece."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    for start in range(0, len(data), PIECE):
        code = np.zeros(1, np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            last = data[start + n - 1 : start + n - 1 + PIECE].astype(np.uint32)
            if not len(last):
                break
            code = code[: len(last)] * np.uint32(257) + last + np.uint32(1) if n > 1 else last + np.uint32(1)
            if n in LENGTHS:
                yield ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int32)


@dataclass
class LanguageModel:
    """A text is judged by the mean of its subwords' rows of ``table``, which has two columns for each language.

    The first half are logits: the bucket's embedding times the softmax weights.
    The others are log-frequencies in that language's texts, so their mean says
    how familiar the text looks; ``levels`` holds the least that each language accepts.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    levels: np.ndarray

    def _mean(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        total, n = np.zeros(self.table.shape[1]), 0
        for buckets in subwords(text.encode()):
            total += self.table[buckets].sum(0)
            n += len(buckets)
        return np.split(total / max(n, 1), 2)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the prediction is accepted."""
        if text is None or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        logits, familiar = self._mean(text)
        odds = np.exp(self.sharpness * (z := logits + self.bias) - self.sharpness * z.max())
        odds /= odds.sum()
        best = int(odds.argmax())
        accepted = familiar[best] >= self.levels[best]
        if not accepted and DIGIT.search(text):  # long numbers and keys belong to no language
            rest = " ".join(word for word in text.split() if not DIGIT.search(word))
            accepted = has_letter(rest) and self._mean(rest)[1][best] >= self.levels[best]
        return self.languages[best], float(odds[best]), bool(accepted)


def train(features: np.ndarray, labels: list[str], dims: int = 16, epochs: int = 5, rate: float = 0.05,
          seed: int = 5) -> LanguageModel:
    """Fits embeddings and softmax by stochastic gradient descent.

    ``features`` holds a row of bucket numbers for each text.  Every fifth row
    is set aside to calibrate: the sharpness that makes its labels likeliest, and
    how familiar texts of each language look.  The level to reach lies halfway between
    the least familiar of them, but for one in fifty, and subwords never seen in
    that language.  It does not depend on how many labels are right.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros(0))
    random = np.random.default_rng(seed)
    truth = np.searchsorted(languages, labels)
    aside = np.arange(len(labels)) % 5 == 4
    embedding = random.normal(0, 0.1, (BUCKETS, dims))
    weights, bias = random.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    squares = [np.full_like(part, 1e-12) for part in (embedding, weights, bias)]

    def descend(part: np.ndarray, square: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        """A step as long as ``rate`` at first, and shorter the more a value has moved."""
        square[at] += slope**2
        part[at] -= rate * slope / np.sqrt(square[at])

    rows = np.flatnonzero(~aside)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 32)):
            buckets = features[batch]
            hidden = embedding[buckets].mean(1)
            odds = np.exp((z := hidden @ weights + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            used, where = np.unique(buckets, return_inverse=True)
            share = np.zeros((len(batch), len(used)))
            np.add.at(share, (np.repeat(np.arange(len(batch)), buckets.shape[1]), where.ravel()), 1 / buckets.shape[1])
            slope = share.T @ (error @ weights.T)
            descend(weights, squares[1], hidden.T @ error)
            descend(bias, squares[2], error.sum(0))
            descend(embedding, squares[0], slope, used)
    table = (embedding @ weights).astype(np.float32)
    check = aside if aside.any() else ~aside
    logits = table[features[check]].mean(1) + bias
    loss, sharpness = [], np.geomspace(0.25, 16, 25)
    for s in sharpness:
        scaled = s * logits - (s * logits).max(1, keepdims=True)
        loss.append(-(scaled[np.arange(check.sum()), truth[check]] - np.log(np.exp(scaled).sum(1))).mean())
    best = float(sharpness[int(np.argmin(loss))])
    seen = np.stack([np.bincount(features[~aside & (truth == k)].ravel(), minlength=BUCKETS) for k in range(len(languages))], 1) + 0.5
    frequency = np.log(seen / seen.sum(0)).astype(np.float32)
    found = logits.argmax(1)
    familiar = frequency[features[check], found[:, None]].mean(1)
    usual = np.array([np.quantile(familiar[found == k] if (found == k).any() else familiar, 0.02) for k in range(len(languages))])
    levels = (usual + frequency.mean(0)) / 2
    return LanguageModel(languages, np.hstack([table, frequency]), bias, best, levels)


def _features(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``width`` subwords of every text, drawn from all of it with a generator seeded by its length."""
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            found = np.concatenate([*subwords(text.as_py().encode())])
            rows.append(np.random.default_rng(len(found)).choice(found, width).tolist())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), pa.array(rows, pa.list_(pa.int32()))],
                                         ["lang", "draw", "buckets"])


def fit(labelled: DataFrame, per_language: int = 1500, width: int = 512) -> LanguageModel:
    """Trains on a sample of ``doc_id, text, lang``: about ``per_language`` texts of each language.

    Rows without language or letters teach nothing.  The sample follows a hash
    of ``doc_id``, so reruns agree, and is all that comes to the driver:
    ``width`` numbers a text.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = F.broadcast(usable.groupBy("lang").count().withColumnRenamed("lang", "of"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) / float(1 << 53)
    sample = usable.select("doc_id", "text", "lang", draw.alias("draw")).join(counts, F.col("lang") == F.col("of")).filter(
        F.col("draw") < per_language / F.col("count"))
    rows = sample.select("text", "lang", "draw").mapInArrow(
        lambda batches: _features(batches, width), "lang string, draw double, buckets array<int>").toPandas()
    rows = rows.assign(first=[tuple(b[:8]) for b in rows.buckets]).sort_values(["draw", "first"])
    return train(np.array(rows.buckets.tolist(), np.int32).reshape(len(rows), width), rows.lang.tolist())


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang_pred, score, accepted`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted.
    """
    @F.udf("lang_pred string, score double, accepted boolean", useArrow=True)
    def predicted(value):
        return model.predict(value)

    return predicted(text)


def keep_known_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without those whose language the model, fitted on ``training``, rejects.

    Null texts and those without a letter go.  If ``training`` names no
    language, nothing can be judged, and all of ``docs`` stay.
    """
    model = fit(training)
    if not model.languages:
        return docs
    found = docs.withColumn("_language", language_of(docs["text"], model))
    return found.filter("_language.accepted").drop("_language")
