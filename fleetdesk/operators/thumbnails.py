"""Smaller images for reports: PNG photos beyond the size bound, shrunk to their fitted size.

Sizes and fits come from the header, read by Spark, so only photos that need shrinking reach
Python. There each is decoded, resampled and encoded by numpy, one photo at a time.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.operators.evidence import IMAGE_BOUND, PNG_SIGNATURE, image_profile_columns

#: Samples per pixel by PNG colour type: gray, RGB and RGBA.
CHANNELS = {0: 1, 2: 3, 6: 4}

#: Thumbnail rows computed at once.
BAND_ROWS = 64

_SIGNATURE = bytes.fromhex(PNG_SIGNATURE)
# Signature, and the length, name, data and checksum of the header chunk.
_HEADER_END = 8 + 4 + 4 + 13 + 4


def _chunks(image: bytes) -> tuple[bytes, bytes] | None:
    """Header data and packed scan lines of a PNG that is sound up to its end chunk."""
    at, header, packed = 8, b"", []
    while at + 12 <= len(image):
        size = int.from_bytes(image[at : at + 4])
        name, data = image[at + 4 : at + 8], image[at + 8 : at + 8 + size]
        checksum = image[at + 8 + size : at + 12 + size]
        if len(checksum) < 4 or zlib.crc32(data, zlib.crc32(name)) != int.from_bytes(checksum):
            return None
        if name == b"IHDR":
            header = data
        elif name == b"IDAT":
            packed.append(data)
        elif name == b"IEND":
            return header, b"".join(packed)
        at += 12 + size
    return None


def _unfilter(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Samples (row, pixel, channel) of filtered scan lines, as the PNG standard defines them.

    Each pixel depends on those to its left, above, and above left. Pixels on one diagonal
    don't depend on each other, so they are computed together."""
    height, width, channels = lines.shape
    if (kinds <= 2).all():
        out = lines
        for row in range(height):
            if kinds[row] == 1:
                np.cumsum(out[row], axis=0, dtype=np.uint8, out=out[row])
            elif kinds[row] == 2 and row:
                out[row] += out[row - 1]
        return out
    out = np.zeros((height + 1, width + 1, channels), np.uint8)
    flat, source, step = out.reshape(-1, channels), lines.reshape(-1, channels), width
    for diagonal in range(height + width - 1):
        first, last = max(0, diagonal - width + 1), min(height, diagonal + 1)
        here = (first + 1) * (width + 1) + diagonal - first + 1
        rows = slice(here, here + (last - first - 1) * step + 1, step)
        left, above, corner = (
            flat[here - back : here - back + (last - first - 1) * step + 1 : step].astype(np.int16)
            for back in (1, width + 1, width + 2)
        )
        to_left, to_above = np.abs(above - corner), np.abs(left - corner)
        to_corner = np.abs(left + above - 2 * corner)
        nearest = np.where(
            (to_left <= to_above) & (to_left <= to_corner), left, np.where(to_above <= to_corner, above, corner)
        )
        kind = kinds[first:last, None]
        guess = np.where(kind == 4, nearest, np.where(kind == 3, (left + above) >> 1, 0))
        guess += np.where(kind == 1, left, 0) + np.where(kind == 2, above, 0)
        start = first * width + diagonal - first
        filtered = source[start : start + (last - first - 1) * (width - 1) + 1 : max(1, width - 1)]
        flat[rows] = filtered + guess.astype(np.uint8)
    return out[1:, 1:]


def decode_png(image: bytes) -> np.ndarray | None:
    """Samples (row, pixel, channel) of an 8-bit gray, RGB or RGBA photo; None if the file is
    damaged, cut short, interlaced or of another kind."""
    found = _chunks(image)
    if found is None or len(found[0]) != 13:
        return None
    width, height, depth, colour, packing, filtering, interlaced = struct.unpack(">IIBBBBB", found[0])
    channels = CHANNELS.get(colour)
    if depth != 8 or channels is None or packing or filtering or interlaced or not width or not height:
        return None
    size, unpacker = height * (1 + width * channels), zlib.decompressobj()
    try:
        data = unpacker.decompress(found[1], size + 1)
    except zlib.error:
        return None
    if len(data) != size or not unpacker.eof:
        return None
    lines = np.frombuffer(data, np.uint8).reshape(height, -1)
    if lines[:, 0].max() > 4:
        return None
    return _unfilter(lines[:, 0], lines[:, 1:].reshape(height, width, channels).copy())


def _integral(values: np.ndarray, parts: int, first: int, last: int, before: int, total: int) -> np.ndarray:
    """Areas under ``values`` (along the first axis) in the parts from ``first`` to ``last``, of
    equal ``parts`` in all. There are ``total`` values, ``before`` of them ahead of those given.
    A value is ``parts`` units wide, a part ``total`` units."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    whole, rest = np.divmod(np.arange(first, last + 1) * total - before * parts, parts)
    shape = (-1, *(1,) * (values.ndim - 1))
    partial = values[np.minimum(whole, len(values) - 1)].astype(np.int64) * rest.reshape(shape)
    return np.diff(sums[whole] * parts + partial, axis=0)


def shrink(samples: np.ndarray, width: int, height: int) -> np.ndarray:
    """Each pixel of the result is the mean over its rectangle of the source, source pixels
    weighted by their area in it, rounded half up; in whole numbers, so exact."""
    full_height, full_width, _ = samples.shape
    area, out = full_height * full_width, []
    for first in range(0, height, BAND_ROWS):
        last = min(height, first + BAND_ROWS)
        top, bottom = first * full_height // height, -(-last * full_height // height)
        across = _integral(samples[top:bottom].swapaxes(0, 1), width, 0, width, 0, full_width).swapaxes(0, 1)
        sums = _integral(across, height, first, last, top, full_height)
        out.append(((2 * sums + area) // (2 * area)).astype(np.uint8))
    return np.concatenate(out)


def encode_png(samples: np.ndarray) -> bytes:
    """A PNG whose scan lines hold the difference to the line above."""
    height, width, channels = samples.shape
    lines = np.full((height, 1 + width * channels), 2, np.uint8)
    lines[:, 1:] = np.diff(samples.reshape(height, -1), axis=0, prepend=np.uint8(0))
    colour = next(c for c, n in CHANNELS.items() if n == channels)
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    parts = [(b"IHDR", header), (b"IDAT", zlib.compress(lines.tobytes())), (b"IEND", b"")]
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data)) for name, data in parts
    )


def thumbnails(photos: DataFrame, bound: int = IMAGE_BOUND) -> DataFrame:
    """(photo_id, width, height, thumbnail, samples_sha256) of every PNG photo wider or higher
    than ``bound``: its fitted size, a PNG of that size, and a digest of its samples. Photos
    that can't be decoded keep their row, with both null."""
    profile = image_profile_columns(F.col("image"), bound)
    head = F.hex(F.substring("image", 1, _HEADER_END))
    is_png = head.startswith(PNG_SIGNATURE + "0000000D" + b"IHDR".hex()) & (F.length(head) == 2 * _HEADER_END)
    large = photos.filter(is_png & profile["oversize"]).select(
        "photo_id", profile["fit_width"].alias("width"), profile["fit_height"].alias("height"), "image"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                photo, width, height, image = (column[row].as_py() for column in batch.columns)
                samples = decode_png(image)
                small = None if samples is None else shrink(samples, width, height)
                values = [photo, width, height, None, None]
                if small is not None:
                    values[3:] = encode_png(small), hashlib.sha256(small.tobytes()).hexdigest()
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    # Photos are small to read and dear to decode, so they are dealt out by number.
    tasks = int(photos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["photo_id", "width", "height", "thumbnail", "samples_sha256"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
    return large.repartition(tasks, "photo_id").mapInArrow(run, "photo_id long, width int, height int, thumbnail binary, samples_sha256 string")
