"""Thumbnails against a slow exact version: every pixel and filter in turn, with fractions."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pytest

from fleetdesk.operators.thumbnails import decode_png, thumbnails

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def chunk(name: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))


def predicted(kind: int, a: int, b: int, c: int) -> int:
    if kind == 4:
        return min((abs(a + b - c - x), i, x) for i, x in enumerate((a, b, c)))[2]
    return (0, a, b, (a + b) // 2)[kind]


def png(samples: list, kinds: list[int], colour: int, **header: int) -> bytes:
    """A file of rows of pixels of samples; ``kinds`` gives each row's filter."""
    height, width, n = len(samples), len(samples[0]), len(samples[0][0])
    lines = bytearray()
    for y, kind in enumerate(kinds):
        lines.append(kind)
        for x in range(width):
            for k in range(n):
                a = samples[y][x - 1][k] if x else 0
                b = samples[y - 1][x][k] if y else 0
                c = samples[y - 1][x - 1][k] if x and y else 0
                lines.append((samples[y][x][k] - predicted(kind, a, b, c)) % 256)
    fields = {"depth": 8, "colour": colour, "packing": 0, "filtering": 0, "interlaced": 0} | header
    packed = zlib.compress(bytes(lines))
    half = len(packed) // 2
    return (
        SIGNATURE + chunk(b"IHDR", struct.pack(">II", width, height) + bytes(fields.values())) + chunk(b"tEXt", b"made\0up")
        + chunk(b"IDAT", packed[:half]) + chunk(b"IDAT", packed[half:]) + chunk(b"IEND", b"")
    )


def shrunk(samples: list, width: int, height: int) -> bytes:
    rows, columns, out = len(samples), len(samples[0]), bytearray()
    for j in range(height):
        top, bottom = Fraction(j * rows, height), Fraction((j + 1) * rows, height)
        for i in range(width):
            left, right = Fraction(i * columns, width), Fraction((i + 1) * columns, width)
            for k in range(len(samples[0][0])):
                total = sum(
                    (min(bottom, y + 1) - max(top, y)) * (min(right, x + 1) - max(left, x)) * samples[y][x][k]
                    for y in range(floor(top), ceil(bottom))
                    for x in range(floor(left), ceil(right))
                )
                out.append(floor(total / ((bottom - top) * (right - left)) + Fraction(1, 2)))
    return bytes(out)


def picture(rng: random.Random, width: int, height: int, channels: int) -> list:
    return [[[rng.randrange(256) for _ in range(channels)] for _ in range(width)] for _ in range(height)]


@pytest.fixture(scope="module")
def photos():
    """(image, samples, sound) of made-up photos, sound and damaged."""
    rng, out = random.Random(2), []
    for colour, channels in ((0, 1), (2, 3), (6, 4)):
        for width, height in ((13, 9), (9, 13), (200, 1), (1, 150), (33, 141), (17, 16)):
            samples = picture(rng, width, height, channels)
            for most in (2, 4):
                out.append((png(samples, [rng.randint(0, most) for _ in range(height)], colour), samples, True))
    samples = picture(rng, 12, 10, 3)
    whole = png(samples, [4] * 10, 2)
    out.append((whole + b"more", samples, True))
    flipped = bytearray(whole)
    flipped[-40] ^= 1
    damaged = [whole[:-1], whole[:-12], whole[:60], whole[:33], bytes(flipped), png(samples, [4] * 9, 2)]
    damaged[-1] = damaged[-1].replace(damaged[-1][8:33], whole[8:33])  # a line less than the header says
    damaged += [png(samples, [0] * 10, 2, interlaced=1), png(samples, [0] * 10, 2, depth=16), png(samples, [0] * 10, 3)]
    return out + [(image, samples, False) for image in damaged]


def test_thumbnails_equal_a_slow_exact_version(spark, photos):
    small = [None, b"", b"GIF89a" + b"\xff" * 40, photos[0][0][:32], png(picture(random.Random(1), 8, 8, 1), [0] * 8, 0)]
    rows = [(i, image) for i, image in enumerate([*[p[0] for p in photos], *small])]
    found = {r.photo_id: r for r in thumbnails(spark.createDataFrame(rows, "photo_id long, image binary"), bound=8).collect()}
    assert set(found) == set(range(len(photos)))
    for i, (_, samples, sound) in enumerate(photos):
        longest = max(len(samples), len(samples[0]))
        width, height = (max(1, 8 * side // longest) for side in (len(samples[0]), len(samples)))
        assert (found[i].width, found[i].height) == (width, height)
        if sound:
            expected = shrunk(samples, width, height)
            assert found[i].samples_sha256 == hashlib.sha256(expected).hexdigest()
            assert decode_png(bytes(found[i].thumbnail)).tobytes() == expected
        else:
            assert found[i].thumbnail is None and found[i].samples_sha256 is None


def test_decoded_samples(photos):
    for image, samples, sound in photos:
        found = decode_png(image)
        assert np.array_equal(found, samples) if sound else found is None
