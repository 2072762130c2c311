"""Words, word hashes and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Those six are ASCII, so the UTF-8 bytes can be scanned without decoding. A null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in Spark SQL and Python regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Texts are scanned in pieces of about this many bytes; one longer text is a piece of its own.
PIECE_BYTES = 4 << 20
#: Pieces whose words are hashed are smaller, as tables of powers are kept for them.
HASHED_BYTES = 1 << 20

#: Any odd constants serve; these are the splitmix64 and xxhash64 multipliers.
BASE = np.uint64(0x9E3779B185EBCA87)
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64; kept for the usual piece size."""
    usual = HASHED_BYTES + 1
    return _powers(usual, base)[:n] if n <= usual else np.multiply.accumulate(
        np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


@dataclass
class Words:
    """The words of a piece of texts: byte bounds in `data`, and the first word of each text."""

    data: np.ndarray
    bounds: np.ndarray  # byte offsets of the texts, one more than texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of the first word of each text, one more than texts


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets of the texts in them) for runs of texts of about `size` bytes."""
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def cut_texts(cuts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into words that lie end to end: where they meet, and the first word of each text."""
    here = np.zeros(bounds[-1] + 1, bool)
    here[bounds] = here[cuts] = True
    meet = np.flatnonzero(here)
    return meet, np.searchsorted(meet, bounds)


def find_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE_BYTES) -> Words:
    """The runs of bytes that `gaps` doesn't mark."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~gaps[data]
    edge = solid[1:] != solid[:-1]
    starts = np.flatnonzero(edge & solid[1:])
    ends = np.flatnonzero(edge & solid[:-1])
    cut = np.unique(bounds[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[solid[cut] & solid[cut + 1]]  # a word may run on from one text to the next
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z as a-z if `lower`."""
    data = words.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n, int(BASE)), out=sums[1:])
    inverse = pow(int(BASE), -1, 1 << 64)
    return mix((sums[words.ends] - sums[words.starts]) * powers(n, inverse)[words.starts])


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` words of one text; of the whole text if it has fewer."""
    size = min(size, len(hashes))
    if size == 0:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * MIX_B + hashes[k : k + n]
    return mix(total)
