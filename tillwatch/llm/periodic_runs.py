"""Word sequences that repeat back to back, as looping generators and broken page templates leave them.

A run is a stretch of words in which words `period` apart are identical, at least LEAST_REPEATS
periods and LEAST_WORDS words long, and which no neighbouring word extends. Each of its words occurs
at least LEAST_REPEATS times in it, so a word that is rarer than that in the stretch looked at lies
in no run there and splits it. Splitting goes on until nothing changes. Ordinary text falls to
pieces too short for a run; what is left is scanned lag by lag.

The scan compares blocks, not words: a run holds LEAST_REPEATS - 1 equal blocks in a row of any grid
of its period, so a stretch of n words takes about n log n steps, however few distinct words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import ragged, spread
from tillwatch.llm.words import HASHED_BYTES, MIX_B, Words, find_words, mix, pieces, word_hashes

LEAST_REPEATS, LEAST_WORDS = 4, 6
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def surviving_stretches(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches that may hold runs start and end; text_of tells the text of each word."""
    at = np.arange(len(hashes))
    segment = text_of
    while len(at):
        _, where, counts = np.unique(mix(hashes[at] + segment.astype(np.uint64) * MIX_B), return_inverse=True, return_counts=True)
        frequent = counts[where] >= LEAST_REPEATS
        left, old = at[frequent], segment[frequent]
        new = np.cumsum(np.concatenate([[True], (np.diff(left) != 1) | (np.diff(old) != 0)])[: len(left)])
        long = np.bincount(new)[new] >= LEAST_WORDS if len(new) else np.zeros(0, bool)
        done = long.all() and len(left) == len(at)
        at, segment = left[long], new[long]
        if done:
            break
    edge = np.flatnonzero(np.diff(segment)) + 1
    return (at[np.concatenate([[0], edge])], at[np.concatenate([edge - 1, [len(at) - 1]])] + 1) if len(at) else (at, at)


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a stretch of word hashes, each with its smallest period."""
    n, found = len(words), {}
    powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, MIX_B)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    for lag in range(1, n // LEAST_REPEATS + 1):
        grid = sums[::lag]
        blocks = np.diff(grid)
        same = blocks[:-1] * powers[lag] == blocks[1:]  # as far as hashes tell
        rows = same[: len(same) - LEAST_REPEATS + 3].copy()
        for k in range(1, LEAST_REPEATS - 2):
            rows &= same[k : k + len(rows)]
        if not rows.any():
            continue
        hits = np.flatnonzero(rows)
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
            # The run reaches less than a block beyond those that are equal.
            low, high = max(0, (group[0] - 1) * lag), min(n, (group[-1] + LEAST_REPEATS) * lag)
            equal = np.concatenate([[False], words[low : high - lag] == words[low + lag : high], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
            for start, end in edges.tolist():
                length = end - start + lag
                if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                    found.setdefault((low + start, length), lag)  # a multiple of the period has the same bounds
    return [(start, length, period) for (start, length), period in found.items()]


def runs_of_texts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """One row per run: text, start within the text, length, period; by text, start and period."""
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    rows = [(text_of[a], a + start - words.first[text_of[a]], length, period)
            for a, b in zip(*surviving_stretches(text_of, hashes)) for start, length, period in lag_scan(hashes[a:b])]
    found = np.array(rows, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(words: Words, runs: np.ndarray) -> Iterator[bytes]:
    """Each text's words without the repeats inside runs, joined by single spaces."""
    n = len(words.starts)
    change = np.zeros(n + 1, np.int64)
    first = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    kept = np.cumsum(change)[:n] == 0
    # Each word goes with one more byte, which becomes the space after it.
    lengths = np.where(kept, words.ends - words.starts + 1, 0)
    ends = np.cumsum(lengths)
    out = np.append(words.data, np.uint8(32))[spread(words.starts[kept], lengths[kept])]
    out[ends[kept] - 1] = 32
    data, bounds = out.tobytes(), np.concatenate([[0], ends])[words.first]
    for a, b in zip(bounds, bounds[1:]):
        yield data[a : max(a, b - 1)]


def periodic_runs(text: Column) -> Column:
    """The runs of each text by start and period, and the text without their repeats, as a struct."""

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def scan(texts: pa.Array) -> pa.Array:
        runs, counts, collapsed = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)], []
        for data, bounds in pieces(texts, HASHED_BYTES):
            words = find_words(data, bounds)
            found = runs_of_texts(words, word_hashes(words))
            runs.append(found)
            counts.append(np.bincount(found[:, 0], minlength=len(bounds) - 1))
            collapsed += collapse(words, found)
        columns = np.concatenate(runs)[:, 1:].T
        rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return scan(text)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length and period in words, by start and period), collapsed.

    `collapsed` holds the words, joined by single spaces, without those that a run has after its first
    period. Null and empty texts have no runs and an empty `collapsed`. Repeated rows are each
    returned; other columns are ignored. An empty table gives an empty result.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.runs", "found.collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the one that starts first counts, then the one with the smaller
    period; without runs its columns are null.
    """
    # Exact comparison of length / period: cross products, as doubles would round.
    better = lambda a, b: (a["length"] * b["period"] > b["length"] * a["period"])
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    out = found.select("*", top.alias("top"))
    return out.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
