"""Hashes of words and word runs, computed for a whole Arrow batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
#: Bytes hashed at once: small enough for the processor's cache, and a very long text needs no more memory.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
DIGIT = np.arange(1, 257, dtype=U)
DIGIT[65:91] += U(32)  # A-Z count as a-z


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0xA0761D6478BD642F)
    return x ^ (x >> U(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2 ** 64, as many as were ever asked for."""

    up = down = np.ones(1, U)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            made = []
            for factor in (BASE, pow(BASE, -1, 1 << 64)):
                steps = np.full(max(n, PIECE + 1), factor, U)
                steps[0] = 1
                made.append(np.cumprod(steps, dtype=U))
            cls.up, cls.down = made
        return cls.up, cls.down


def _hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word; no word reaches over one of the ``starts`` of texts."""
    word = IS_WORD[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _Powers.of(len(data))
    digits = DIGIT[data] * up[: len(data)]
    total = np.cumsum(digits, dtype=U)
    return mix((total[last] - total[first] + digits[first]) * down[first]), first


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, bounds)`` for runs of rows; the words of the run's row i are ``hashes[bounds[i]:bounds[i + 1]]``.

    Words lie between ASCII white space, and A-Z count as a-z.  Null texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1, row + 1)
        begin, end = int(offsets[row]), int(offsets[stop])
        if end - begin <= PIECE:
            starts = offsets[row : stop + 1] - begin
            hashes, first = _hash_words(data[begin:end], starts) if end > begin else (np.empty(0, U), np.empty(0, np.int64))
            yield row, hashes, np.searchsorted(first, starts)
        else:  # one long text, cut between words
            parts = []
            while begin < end:
                cut = min(begin + PIECE, end)
                while cut < end and IS_WORD[data[cut - 1]]:
                    gap = np.flatnonzero(~IS_WORD[data[cut : cut + PIECE]])
                    cut = cut + int(gap[0]) + 1 if len(gap) else min(cut + PIECE, end)
                parts.append(_hash_words(data[begin:cut], np.zeros(1, np.int64))[0])
                begin = cut
            hashes = np.concatenate(parts)
            yield row, hashes, np.array([0, len(hashes)])
        row = stop


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words, by its first word."""
    out = np.zeros(max(len(hashes) - width + 1, 0), U)
    for i in range(width):
        out = mix(out * U(31) + hashes[i : i + len(out)])
    return out


def wide_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Like ``runs``, for wide ones: made of two runs half as long or longer, and so on."""
    out, step = hashes, 1
    while 2 * step <= width:
        out, step = mix(out[:-step] * U(31) + out[step:]), 2 * step
    return mix(out[: len(hashes) - width + 1] * U(31) + out[width - step :])


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; fewer words than ``width`` make one shingle, none an empty set."""
    for _, hashes, bounds in word_hashes(texts):
        every = runs(hashes, width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(every[a : b - width + 1])
            else:
                yield runs(hashes[a:b], b - a) + U(b - a) if b > a else np.empty(0, U)
