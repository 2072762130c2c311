"""Values of whole texts put together from those of their distinct words, and other small helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have."""
    return name + "_" * (1 + max(map(len, table.columns), default=0))


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from all its values in a row and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for lengths[0] places, then from starts[1] on, and so on."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordIds:
    """The ids of each distinct word seen, encoded on first use.

    encode: sorted distinct words as UTF-8 -> the ids of each. Up to `most` words are kept, then all
    are forgotten at once, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable], most: int = 1_500_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, new: list[bytes]) -> None:
        found = list(self.encode(new))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def __call__(self, data: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has.

        bounds: where the words meet in `data`, ends included; first: the first word of each text,
        one more than texts.
        """
        if len(self.known) > self.most:
            self.forget()
        buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
        words = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(sorted(new))
        codes = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        lengths = self.lengths[codes]
        return self.ids[spread(self.starts[codes], lengths)], np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])
