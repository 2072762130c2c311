"""Rules that tell usable text from junk: counts of words and repeats, and compression bands.

Repetitive text compresses too well and random text hardly at all. How well ordinary text
compresses depends on its length, so each length has its own band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.words import BASE, HASHED_BYTES, MIX_B, find_words, mix, pieces, powers, word_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Bands:
    """Bytes per compressed byte that ordinary text has, by its length in bytes.

    limits: (length, least ratio, greatest ratio), in ascending order; between two lengths the limits
    follow the logarithm of the length. The greatest ratios lie a few percent above those of the
    documents labelled good, the least ones well below.
    chunk_bytes: size of the fixed chunks; a shorter rest at the end counts with the whole text only.
    bad_share: a text is rejected if more than this share of its chunks is outside their band.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.0, 3.0), (256, 1.15, 1.92), (512, 1.25, 1.99), (1024, 1.35, 2.10), (2048, 1.45, 2.20),
        (4096, 1.55, 2.30), (8192, 1.6, 2.40), (32768, 1.6, 2.60), (1 << 20, 1.6, 3.5))
    chunk_bytes: int = 2048
    bad_share: float = 0.5

    def outside(self, lengths: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        at, low, high = zip(*self.limits)
        size, at = np.log(np.maximum(lengths, 1)), np.log(at)
        return (ratios < np.interp(size, at, low)) | (ratios > np.interp(size, at, high))


def repeated(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash occurs twice or more within its group."""
    _, where, counts = np.unique(mix(hashes + groups.astype(np.uint64) * BASE), return_inverse=True, return_counts=True)
    return counts[where] > 1


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """FIELDS for each text of a piece."""
    words = find_words(data, bounds)
    n_words = np.diff(words.first)
    text_of = np.repeat(np.arange(len(n_words)), n_words)

    hashes = word_hashes(words)
    again = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        windows = (hashes[:-2] * MIX_B + hashes[1:-1]) * MIX_B + hashes[2:]
        whole = text_of[:-2] == text_of[2:]
        at = np.flatnonzero(whole)
        at = at[repeated(text_of[at], windows[at])]
        for k in range(3):
            again[at + k] = True

    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.starts, 1)
    np.add.at(in_word, words.ends, -1)
    letters = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)

    # Lines: cut at each line break and at the texts' bounds; the hash covers the line's own bytes.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    stops = stops - ((stops > starts) & (data[stops - 1] == 10)) if len(starts) else stops
    worded = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[worded], stops[worded]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), int(BASE)))]) if len(data) else np.zeros(1, np.uint64)
    line_hashes = (sums[stops] - sums[starts]) * powers(len(data) + 1, pow(int(BASE), -1, 1 << 64))[starts]
    line_of = np.searchsorted(bounds, starts, "right") - 1
    _, first = np.unique(mix(line_hashes + line_of.astype(np.uint64) * MIX_B), return_index=True)
    n_lines, n_distinct = (np.bincount(x, minlength=len(n_words)) for x in (line_of, line_of[first]))
    return {
        "n_words": n_words, "word_chars": per_text(letters, bounds), "n_symbols": per_text(SYMBOLS[data], bounds),
        "n_dup_lines": n_lines - n_distinct, "n_repeat_words": per_text(again, words.first),
    }


def compression(data: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of each whole text, and the share of its chunks that are outside their band."""
    packer, view = zstandard.ZstdCompressor(level=1), memoryview(np.ascontiguousarray(data))
    ratio = lambda a, b: (b - a) / len(packer.compress(view[a:b]))
    whole = np.array([ratio(a, b) if b > a else 0.0 for a, b in zip(bounds, bounds[1:])])
    step, shares = bands.chunk_bytes, np.zeros(len(whole))
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if chunks := [ratio(c, c + step) for c in range(a, b - step + 1, step)]:
            shares[i] = bands.outside(np.full(len(chunks), step), np.array(chunks)).mean()
    return whole, shares


def text_quality(text: Column, bands: Bands = Bands()) -> Column:
    """FIELDS, the compression ratio, the share of odd chunks and the verdict on each text, as a struct.

    base_failed: under 50 words, or over half of the words in repeated three-word windows.
    """
    kind = ", ".join(f"{name}: bigint" for name in FIELDS)

    @F.arrow_udf(f"struct<{kind}, ratio: double, odd_chunks: double, base_failed: boolean, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for data, bounds in pieces(texts, HASHED_BYTES):
            found = text_counts(data, bounds)
            found["ratio"], found["odd_chunks"] = compression(data, bounds, bands)
            found["base_failed"] = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            odd = bands.outside(np.diff(bounds), found["ratio"]) | (found["odd_chunks"] > bands.bad_share)
            found["kept"] = ~(found["base_failed"] | odd)
            parts.append(pa.StructArray.from_arrays([pa.array(x.astype(np.int64) if n in FIELDS else x) for n, x in found.items()], list(found)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return judge.asNondeterministic()(text)  # so that a filter on the verdict doesn't run it again


def judge_documents(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, ratio, odd_chunks.

    A null or empty text has no words and is rejected. Repeated rows are judged each; other columns
    are ignored. An empty table gives an empty result.
    """
    found = docs.select("doc_id", text_quality(F.col("text"), bands).alias("found"))
    return found.select("doc_id", *(f"found.{x}" for x in (*FIELDS, "base_failed", "kept", "ratio", "odd_chunks")))


def keep_good(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The documents that pass, with their own columns."""
    verdict = "_verdict" + "_" * max(map(len, docs.columns))
    return docs.withColumn(verdict, text_quality(docs["text"], bands)).where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
