"""Column expressions over embedding vectors (``array<float>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits of the vector collection: vector length and title size in UTF-8 bytes.
COLLECTION_DIM = 512
COLLECTION_MAX_TITLE_BYTES = 500


def has_bad_element(vec: Column) -> Column:
    """True when the vector holds a null or NaN element."""
    # NaN counts as the greatest number.
    return F.isnan(F.array_max(vec)) | (F.size(F.array_compact(vec)) < F.size(vec))


def vector_reason(vec: Column, dim: int = COLLECTION_DIM) -> Column:
    """Why a vector cannot be indexed: ``null_vector``, ``wrong_dim`` or ``bad_element``; null when usable."""
    return (
        F.when(vec.isNull(), F.lit("null_vector"))
        .when(F.size(vec) != dim, F.lit("wrong_dim"))
        .when(has_bad_element(vec), F.lit("bad_element"))
    )


def title_reason(title: Column, max_bytes: int = COLLECTION_MAX_TITLE_BYTES) -> Column:
    """Why a title cannot be stored: ``null_title`` or ``title_too_long`` (bytes, not characters)."""
    return (
        F.when(title.isNull(), F.lit("null_title"))
        .when(F.octet_length(title) > max_bytes, F.lit("title_too_long"))
    )


def cosine_similarity(a: Column, b: Column) -> Column:
    """Cosine similarity of two vectors in double precision; 0 when either norm is 0.

    A per-row SQL expression for scoring a few pairs (for example in a
    ``SELECT``); bulk search uses the block scorer in
    :mod:`librarium.operators.nearest` instead.
    """
    pairs = F.arrays_zip(a.cast("array<double>").alias("x"), b.cast("array<double>").alias("y"))
    dot = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p["x"] * p["y"])
    na = F.sqrt(F.aggregate(a.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x))
    nb = F.sqrt(F.aggregate(b.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when((na * nb) > 0, dot / (na * nb)).when(a.isNotNull() & b.isNotNull(), F.lit(0.0))


def l2_squared(a: Column, b: Column) -> Column:
    """Sum of squared element differences in double precision."""
    pairs = F.arrays_zip(a.cast("array<double>").alias("x"), b.cast("array<double>").alias("y"))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (p["x"] - p["y"]) * (p["x"] - p["y"]))


def vector_to_string(vec: Column) -> Column:
    """The vector as decimal text joined by commas, each value reading back to the same float."""
    return F.concat_ws(",", vec.cast("array<string>"))


def parse_vector_string(text: Column) -> Column:
    """The inverse of :func:`vector_to_string`: comma-joined decimal text back to ``array<float>``."""
    return F.when(text.isNotNull() & (text != ""), F.split(text, ",").cast("array<float>")).when(
        text == "", F.array().cast("array<float>")
    )
