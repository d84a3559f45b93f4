"""Deterministic encoders used by the tests in place of a model."""

import numpy as np


class MeanColour:
    """Mean R, G, B, then width and height."""

    def __call__(self, images):
        return [np.array([*img.reshape(-1, 3).mean(axis=0), img.shape[1], img.shape[0]], dtype=np.float32)
                for img in images]


def mean_colour_factory():
    return MeanColour()


class WordCount:
    """Number of words and characters; fails for texts over ten words."""

    def __call__(self, texts):
        out = []
        for t in texts:
            if len(t.split()) > 10:
                raise ValueError("too long")
            out.append(np.array([len(t.split()), len(t)], dtype=np.float32))
        return out


def word_count_factory():
    return WordCount()
