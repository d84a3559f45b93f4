"""Applying a supplied encoder to covers and query texts, in batches, on the executors.

Encoders are supplied by the caller as a *factory*: a picklable callable that
returns the encoder.  The factory is called once per task, so a model is
loaded once per task rather than once per row, and the encoder is applied to
lists of up to ``batch_size`` inputs at a time.

* image encoder: ``encode(images) -> vectors`` where each image is a
  ``numpy.uint8`` array of shape ``(height, width, 3)``;
* text encoder: ``encode(texts) -> vectors``, where a ``None`` entry in the
  result, or an exception for a single text, means the text cannot be encoded.

Image encoder errors are not swallowed: they fail the job.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from librarium.operators.imagecodec import decode_image


def embed_images(
    covers: DataFrame, encoder_factory: Callable[[], Callable], batch_size: int = 64, key: str = "url",
    out: str = "image_embedding",
) -> DataFrame:
    """``key, out``: the encoder's vector for each decoded cover (``width, height, rgb``).

    Results do not depend on batch size or partitioning as long as the encoder
    is a deterministic function of each image.
    """
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder_factory()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start : start + batch_size]
                images = [_pixels(*cover) for cover in zip(part["width"], part["height"], part["rgb"])]
                yield pd.DataFrame({key: part[key].to_numpy(), out: _encode_images(encode, images)})

    return covers.select(key, "width", "height", "rgb").mapInPandas(run, schema)


def _pixels(width, height, rgb) -> np.ndarray:
    return np.frombuffer(rgb, dtype=np.uint8).reshape(int(height), int(width), 3)


def _encode_images(encode: Callable, images: list[np.ndarray]) -> list[np.ndarray]:
    vectors = encode(images)
    if len(vectors) != len(images):
        raise ValueError("the image encoder returned a different number of vectors")
    return [np.asarray(v, dtype=np.float32) for v in vectors]


def embed_bodies(
    fetched: DataFrame, encoder_factory: Callable[[], Callable], batch_size: int = 64,
    decoder: Callable[[bytes], tuple] | None = None,
) -> DataFrame:
    """``url, image_embedding`` for each downloaded body (``url, content``) that is a real cover.

    Decodes and encodes in one pass, so pixels never leave the task.  Bodies
    that do not decode and 1x1 placeholders give no row.
    """
    decode = decoder or decode_image

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, urls, images = encoder_factory(), [], []

        def encoded() -> pd.DataFrame:
            return pd.DataFrame({"url": urls, "image_embedding": _encode_images(encode, images)})

        for batch in batches:
            for url, body in zip(batch["url"], batch["content"]):
                try:
                    width, height, rgb = decode(body)
                except ValueError:
                    continue
                if (width, height) == (1, 1):
                    continue
                urls.append(url)
                images.append(_pixels(width, height, rgb))
                if len(images) == batch_size:
                    yield encoded()
                    urls, images = [], []
        if images:
            yield encoded()

    return fetched.select("url", "content").mapInPandas(run, "url string, image_embedding array<float>")


def embed_texts(
    requests: DataFrame, encoder_factory: Callable[[], Callable], batch_size: int = 64, key: str = "query_id",
    text_col: str = "query_text", out: str = "embedding",
) -> DataFrame:
    """``key, out``: the encoder's vector for each text, exactly as given (no trimming or truncation).

    Null or empty texts give a null vector without calling the encoder; a text
    the encoder rejects gives a null vector and the job continues.
    """
    schema = T.StructType([T.StructField(key, requests.schema[key].dataType), T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder_factory()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start : start + batch_size]
                texts = list(part[text_col])
                todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
                vectors = [None] * len(texts)
                if todo:
                    try:
                        encoded = list(encode([texts[i] for i in todo]))
                    except Exception:
                        encoded = [_encode_one(encode, texts[i]) for i in todo]
                    for i, v in zip(todo, encoded):
                        vectors[i] = None if v is None else np.asarray(v, dtype=np.float32)
                yield pd.DataFrame({key: part[key].to_numpy(), out: vectors})

    return requests.select(*dict.fromkeys([key, text_col])).mapInPandas(run, schema)


def _encode_one(encode, text):
    try:
        return list(encode([text]))[0]
    except Exception:
        return None
