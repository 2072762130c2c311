"""Token counts of a byte-level BPE vocabulary, by merging alone.

Each pre-token starts as one symbol a byte. A heap holds the adjacent pairs by merge rank and a
linked list the symbols; popping the lowest pair merges it. The count is the number of first
symbols minus the number of merges, so no token ids are made.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import WordIds
from tillwatch.llm.words import SPACE_BYTES, cut_texts, pieces



#: Unicode white space, for a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
KEPT_TOKENS = 1 << 20
#: Bytes that can end or begin a white space letter beyond ASCII.
WIDE_SPACE_ENDS, WIDE_SPACE_STARTS = (np.isin(np.arange(256), x) for x in ([0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F], [0xC2, 0xE1, 0xE2, 0xE3]))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeCounts:
    """A vocabulary's merges, and the token counts of the words seen."""

    def __init__(self, path: str):
        self.merge = lru_cache(maxsize=KEPT_TOKENS)(self.merge)
        self.words = WordIds(lambda words: ([self.count(word.decode())] for word in words))
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.first = [vocabulary[letter] for letter in byte_letters()]
        self.ranks: dict[int, int] = {}  # of a pair, both ids in one number
        self.merged: list[int] = []  # the id that the pair of each rank becomes
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def merge(self, word: bytes) -> int:
        """The number of symbols left when no adjacent pair has a rank."""
        ranks, merged, symbols = self.ranks, self.merged, [self.first[b] for b in word]
        count = end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        rank_at = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]  # of the pair that begins there now
        heap = [rank << 32 | at for at, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            rank, at = top >> 32, top & 0xFFFFFFFF
            if rank_at[at] != rank:
                continue
            symbols[at] = merged[rank]
            gone = after[at]
            rank_at[gone] = rank_at[at] = -1
            count -= 1
            after[at] = right = after[gone]
            if right < end:
                before[right] = at
                if (rank := ranks.get(symbols[at] << 32 | symbols[right], -1)) >= 0:
                    rank_at[at] = rank
                    heapq.heappush(heap, rank << 32 | at)
            if (left := before[at]) >= 0:
                rank_at[left] = rank = ranks.get(symbols[left] << 32 | symbols[at], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | left)
        return count

    def count(self, text: str) -> int:
        """A special string inside the text is one token, as it is for the vocabulary's own library."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.merge(token.encode()) for part in parts for token in PRE_TOKEN.findall(part))

    def count_texts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text of a piece, which is cut only where no pre-token can span the cut.

        That is at a space or line break alone between two letters that aren't white space; the
        space goes with the letter after it, the line break stands alone.
        """
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64)
        after_c3 = np.concatenate([[False], data[:-1] == 0xC3])
        ends = ~SPACE_BYTES[data] & (~WIDE_SPACE_ENDS[data] | after_c3) & ((data < 28) | (data > 31))
        starts = ~SPACE_BYTES[data] & ~WIDE_SPACE_STARTS[data] & ((data < 28) | (data > 31))
        at = np.flatnonzero(ends[:-2] & starts[2:] & ((data[1:-1] == 32) | (data[1:-1] == 10))) + 1
        counts, per_text = self.words(data, *cut_texts(np.concatenate([at, at[data[at] == 10] + 1]), bounds))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(per_text)])])


@lru_cache(maxsize=2)
def counts_of(path: str) -> MergeCounts:
    return MergeCounts(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each text under the byte-level BPE vocabulary in the file `vocabulary`; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = counts_of(vocabulary)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(counts.count_texts(*piece) for piece in pieces(texts))]))

    return count(text)


def document_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted each; other columns
    are ignored. An empty table gives an empty result.
    """
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return document_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
