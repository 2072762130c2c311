"""Compression ratios and their bands against a plain statement, over made-up texts."""

import math
import random

import numpy as np
import pytest
import zstandard

from tillwatch.llm.quality import Bands, compression


def out_of_band(bands, length, ratio):
    """The limits lie on straight lines between two lengths' logarithms, and stay level beyond the ends."""
    limits = bands.limits
    if length <= limits[0][0]:
        low, high = limits[0][1:]
    elif length >= limits[-1][0]:
        low, high = limits[-1][1:]
    else:
        a, b = next((a, b) for a, b in zip(limits, limits[1:]) if a[0] <= length < b[0])
        part = math.log(length / a[0]) / math.log(b[0] / a[0])
        low, high = (a[k] + part * (b[k] - a[k]) for k in (1, 2))
    return not low <= ratio <= high


def test_ratios_and_odd_chunks():
    rng = random.Random(13)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choices(words, k=3000)).encode()
    texts = [b"", b"x", prose[:300], prose, b"same words " * 900, rng.randbytes(9000), prose[:4096] + b"again " * 1500, prose[:2048]]
    bands = Bands()
    whole, shares = compression(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), bands)
    ratio = lambda data: len(data) / len(zstandard.ZstdCompressor(level=1).compress(data))
    for text, got, share in zip(texts, whole, shares):
        chunks = [text[i : i + 2048] for i in range(0, len(text) - 2047, 2048)]
        odd = [out_of_band(bands, 2048, ratio(c)) for c in chunks]
        assert got == pytest.approx(ratio(text)) and share == pytest.approx(sum(odd) / max(1, len(odd)))
        assert bands.outside(np.array([len(text)]), np.array([got]))[0] == out_of_band(bands, len(text), got)
    assert shares[4] == shares[5] == 1 and 0 < shares[6] < 1
