"""The built-in PNG and GIF decoder against images encoded in the test."""

import struct
import zlib

import numpy as np
import pytest

from librarium.operators.imagecodec import decode_image

# A 1x1 white GIF, the placeholder served for unknown covers.
PLACEHOLDER_GIF = (
    b"GIF89a\x01\x00\x01\x00\x80\x00\x00\xff\xff\xff\x00\x00\x00!\xf9\x04\x01\x00\x00\x00\x00"
    b",\x00\x00\x00\x00\x01\x00\x01\x00\x00\x02\x02D\x01\x00;"
)


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, color: int, filters) -> bytes:
    h, w = pixels.shape[:2]
    channels = pixels.shape[2] if pixels.ndim == 3 else 1
    rows = pixels.reshape(h, w * channels).astype(np.int64)
    raw = bytearray()
    prior = np.zeros(w * channels, dtype=np.int64)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = rows[y]
        out = []
        for i, x in enumerate(line):
            left = line[i - channels] if i >= channels else 0
            up = prior[i]
            up_left = prior[i - channels] if i >= channels else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, up_left)][kind]
            out.append((x - pred) % 256)
        raw.append(kind)
        raw.extend(out)
        prior = line
    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_rgb_and_rgba_and_grey_png(filters):
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, size=(5, 4, 3), dtype=np.uint8)
    assert decode_image(encode_png(rgb, 2, filters)) == (4, 5, rgb.tobytes())
    rgba = rng.integers(0, 256, size=(3, 2, 4), dtype=np.uint8)
    assert decode_image(encode_png(rgba, 6, filters)) == (2, 3, rgba[:, :, :3].tobytes())
    grey = rng.integers(0, 256, size=(2, 3), dtype=np.uint8)
    assert decode_image(encode_png(grey, 0, filters)) == (3, 2, np.repeat(grey[:, :, None], 3, axis=2).tobytes())


def test_placeholder_gif():
    assert decode_image(PLACEHOLDER_GIF) == (1, 1, b"\xff\xff\xff")


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"<!DOCTYPE html><html><body>not found</body></html>",  # an error page, made up for the test
        None,
    ],
)
def test_non_images_are_rejected(body):
    with pytest.raises(ValueError):
        decode_image(body)


def test_truncated_png_is_rejected():
    png = encode_png(np.zeros((4, 4, 3), dtype=np.uint8), 2, [0])
    for cut in (len(png) - 5, len(png) // 2, 20):
        with pytest.raises(ValueError):
            decode_image(png[:cut])


def test_short_header_chunk_is_undecodable():
    import struct
    import zlib

    import pytest

    from librarium.operators import imagecodec

    # A deliberately corrupted image: its header is a byte short, with a valid checksum.
    body = b"IHDR" + bytes(12)
    data = b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 12) + body + struct.pack(">I", zlib.crc32(body))
    with pytest.raises(ValueError, match="header"):
        imagecodec.decode_image(data)
