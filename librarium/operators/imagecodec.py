"""A small decoder for the cover formats the catalogue receives: PNG and GIF.

It is the default per-image helper of the cover decoding job and can be
replaced by any callable with the same interface: bytes in, ``(width, height,
rgb)`` out, raising ``ValueError`` when the bytes are not a decodable image.
The format is told from the bytes, never from a reported content type.

PNG: 8-bit greyscale, grey+alpha, RGB, RGBA or palette, not interlaced; every
chunk's CRC is checked and the image must end with ``IEND``.  GIF: the first
frame, drawn on the logical screen, colour indexes mapped through the local or
global palette.  Alpha is dropped, not blended.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def decode_image(data: bytes) -> tuple[int, int, bytes]:
    """Decode PNG or GIF bytes into ``(width, height, rgb)``; ``rgb`` is rows top to bottom, R, G, B per pixel."""
    if data is None or len(data) == 0:
        raise ValueError("empty body")
    data = bytes(data)
    if data.startswith(_PNG_SIGNATURE):
        return _decode_png(data)
    if data[:6] in (b"GIF87a", b"GIF89a"):
        return _decode_gif(data)
    raise ValueError("not a PNG or GIF image")


def _decode_png(data: bytes) -> tuple[int, int, bytes]:
    pos, header, palette, idat, ended = 8, None, None, [], False
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > len(data):
            raise ValueError("truncated chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4 : end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk checksum")
        if kind == b"IHDR":
            if length != 13:
                raise ValueError("bad header length")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, color, _, _, interlace = header
    if depth != 8 or interlace != 0 or color not in _PNG_CHANNELS or width == 0 or height == 0:
        raise ValueError("unsupported PNG layout")
    channels = _PNG_CHANNELS[color]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ValueError("corrupt image data") from exc
    stride = width * channels
    if len(raw) != height * (stride + 1):
        raise ValueError("image data has the wrong size")
    pixels = _unfilter(raw, width, height, channels).reshape(height, width, channels)
    if color == 0:
        rgb = np.repeat(pixels, 3, axis=2)
    elif color == 4:
        rgb = np.repeat(pixels[:, :, :1], 3, axis=2)
    elif color == 3:
        if palette is None or int(pixels.max()) >= len(palette):
            raise ValueError("palette index out of range")
        rgb = palette[pixels[:, :, 0]]
    else:
        rgb = pixels[:, :, :3]
    return width, height, np.ascontiguousarray(rgb, dtype=np.uint8).tobytes()


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        start = y * (stride + 1)
        kind = raw[start]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=start + 1).astype(np.int32)
        if kind == 0:
            row = line
        elif kind == 1:
            row = np.cumsum(line.reshape(width, bpp), axis=0).reshape(-1) & 0xFF
        elif kind == 2:
            row = (line + prior) & 0xFF
        elif kind in (3, 4):
            row = _unfilter_sequential(kind, line.tolist(), prior.tolist(), bpp)
        else:
            raise ValueError("unknown PNG filter")
        out[y] = row
        prior = np.asarray(row, dtype=np.int32)
    return out


def _unfilter_sequential(kind: int, line: list, prior: list, bpp: int) -> np.ndarray:
    row = [0] * len(line)
    for i, x in enumerate(line):
        left = row[i - bpp] if i >= bpp else 0
        up = prior[i]
        if kind == 3:
            row[i] = (x + ((left + up) >> 1)) & 0xFF
        else:
            up_left = prior[i - bpp] if i >= bpp else 0
            p = left + up - up_left
            pa, pb, pc = abs(p - left), abs(p - up), abs(p - up_left)
            pred = left if pa <= pb and pa <= pc else (up if pb <= pc else up_left)
            row[i] = (x + pred) & 0xFF
    return np.asarray(row, dtype=np.int32)


def _decode_gif(data: bytes) -> tuple[int, int, bytes]:
    if len(data) < 13:
        raise ValueError("truncated GIF")
    width, height, flags, background, _ = struct.unpack("<HHBBB", data[6:13])
    pos = 13
    global_palette = None
    if flags & 0x80:
        size = 3 * (2 ** ((flags & 0x07) + 1))
        global_palette = _palette(data, pos, size)
        pos += size
    while pos < len(data):
        marker = data[pos]
        if marker == 0x21:
            pos = _skip_blocks(data, pos + 2)
        elif marker == 0x2C:
            return _gif_frame(data, pos, width, height, global_palette, background)
        elif marker == 0x3B:
            break
        else:
            raise ValueError("corrupt GIF")
    raise ValueError("GIF without an image")


def _palette(data: bytes, pos: int, size: int) -> np.ndarray:
    if pos + size > len(data):
        raise ValueError("truncated GIF palette")
    return np.frombuffer(data, dtype=np.uint8, count=size, offset=pos).reshape(-1, 3)


def _skip_blocks(data: bytes, pos: int) -> int:
    while True:
        if pos >= len(data):
            raise ValueError("truncated GIF block")
        size = data[pos]
        pos += 1 + size
        if size == 0:
            return pos


def _gif_frame(data, pos, width, height, global_palette, background):
    if pos + 10 > len(data):
        raise ValueError("truncated GIF frame")
    left, top, fw, fh, flags = struct.unpack("<HHHHB", data[pos + 1 : pos + 10])
    pos += 10
    palette = global_palette
    if flags & 0x80:
        size = 3 * (2 ** ((flags & 0x07) + 1))
        palette = _palette(data, pos, size)
        pos += size
    if palette is None:
        raise ValueError("GIF without a palette")
    if pos >= len(data):
        raise ValueError("truncated GIF frame")
    min_code = data[pos]
    pos += 1
    chunks = []
    while True:
        if pos >= len(data):
            raise ValueError("truncated GIF data")
        size = data[pos]
        if size == 0:
            break
        chunks.append(data[pos + 1 : pos + 1 + size])
        pos += 1 + size
    indexes = _lzw(b"".join(chunks), min_code, fw * fh)
    if len(indexes) < fw * fh:
        raise ValueError("truncated GIF pixels")
    frame = np.frombuffer(bytes(indexes[: fw * fh]), dtype=np.uint8).reshape(fh, fw)
    if flags & 0x40:
        order = [y for start, step in ((0, 8), (4, 8), (2, 4), (1, 2)) for y in range(start, fh, step)]
        deinterlaced = np.empty_like(frame)
        deinterlaced[order] = frame
        frame = deinterlaced
    if int(frame.max(initial=0)) >= len(palette):
        raise ValueError("GIF colour index out of range")
    bg = palette[background] if background < len(palette) else np.zeros(3, dtype=np.uint8)
    canvas = np.empty((height, width, 3), dtype=np.uint8)
    canvas[:, :] = bg
    h = max(0, min(fh, height - top))
    w = max(0, min(fw, width - left))
    canvas[top : top + h, left : left + w] = palette[frame[:h, :w]]
    return width, height, canvas.tobytes()


def _lzw(data: bytes, min_code: int, limit: int) -> bytearray:
    if not 1 <= min_code <= 11:
        raise ValueError("bad GIF code size")
    clear, stop = 1 << min_code, (1 << min_code) + 1
    table = [bytes([i]) for i in range(clear)] + [b"", b""]
    size, out, prev, buf, nbits = min_code + 1, bytearray(), None, 0, 0
    for byte in data:
        buf |= byte << nbits
        nbits += 8
        while nbits >= size:
            code = buf & ((1 << size) - 1)
            buf >>= size
            nbits -= size
            if code == clear:
                table = table[: clear + 2]
                size, prev = min_code + 1, None
                continue
            if code == stop:
                return out
            if prev is None:
                if code >= len(table):
                    raise ValueError("corrupt GIF data")
                entry = table[code]
            elif code < len(table):
                entry = table[code]
                table.append(prev + entry[:1])
            elif code == len(table):
                entry = prev + prev[:1]
                table.append(entry)
            else:
                raise ValueError("corrupt GIF data")
            out += entry
            prev = entry
            if len(out) >= limit:
                return out
            if len(table) == (1 << size) and size < 12:
                size += 1
    return out
