"""SentencePiece encoding and decoding of whole texts, with a unigram or a BPE model.

A forward pass over a word finds, for each prefix, the last piece of that prefix's encoding. With a
unigram model that is the piece that ends the path of the greatest sum of scores. A BPE model's scores
only tell the order of merges and can't be added up, so there it is the one piece that ends there and
can stand beside the last piece before it: two pieces stand side by side in an encoding exactly if
merging their joined text gives them back.
Distinct words are sorted, which is a depth-first walk of their trie, and the forward states of a
prefix that two words share are computed once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import WordIds, ragged, spread
from tillwatch.llm.words import cut_texts, pieces

#: SentencePiece writes a space as this letter, and one more before the text.
MARK = "▁"
#: A task remembers so many words at most, to bound its memory.
KEPT_WORDS = 500_000
#: And of so many pairs of pieces whether they stand side by side; most words are made of the same pairs.
KEPT_PAIRS = 1 << 18
NEVER = 1 << 60
#: A letter that is no piece scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0


class Pieces:
    """A unigram or BPE model with byte fallback, read from a .model file.

    A model is a BPE one if all its scores are whole numbers: they number the merges. Of paths whose sums
    differ only by rounding, another may be taken than by a sum over the whole text.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.unk_id() in self.bytes:
            raise ValueError("this model has no pieces for single bytes")
        self.texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
        own = [i for i in range(len(self.texts)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in own}
        #: Places in the order in which pieces are merged: the best score first.
        self.order = {self.texts[i]: n for n, i in enumerate(sorted(own, key=lambda i: -model.get_score(i)))}
        self.joined: dict[str, tuple[str, ...]] = {}
        scores = {self.texts[i]: model.get_score(i) for i in own}
        self.scores = {} if all(x.is_integer() for x in scores.values()) else scores
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        #: The letters and the pieces that merging gives, numbered; letters that are no pieces join when first met.
        self.numbers = {} if self.scores else {piece: i for piece, i in self.ids.items() if len(piece) == 1 or self.halves(piece)}
        self.side_by_side: dict[int, bool] = {}
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("a piece of this model spans two words")
        self.longest = max(map(len, self.ids))
        byte_of = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        as_bytes = [byte_of.get(i) or piece.replace(MARK, " ").encode() for i, piece in enumerate(self.texts)]
        self.lengths = np.array([*map(len, as_bytes)])
        self.starts, self.spelled = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(as_bytes), np.uint8)
        self.encoder = WordIds(lambda words: self.encode_sorted([w.decode().replace(" ", MARK) for w in words]), KEPT_WORDS)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids in a row, and how many each text has; each text begins with a space of its own."""
        space, line = data == 32, data == 10
        cut = np.flatnonzero((space[1:] & ~space[:-1]) | line[1:] | line[:-1]) + 1
        return self.encoder(data, *cut_texts(cut, bounds))

    def halves(self, piece: str) -> tuple[str, ...]:
        """The two parts that merging a piece's letters joins last; none if it never gives the piece."""
        found = self.joined.get(piece)
        if found is None:
            parts = list(piece)
            while len(parts) > 2:  # join the adjacent pair that makes the best piece, the leftmost of equals
                order, at = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if order == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self.joined[piece] = tuple(parts) if len(parts) == 2 and piece in self.order else ()
        return found

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stand side by side in an encoding.

        They do unless, while both were being merged, their neighbouring parts would have been joined
        first. So the merges are taken back one by one, the latest first.
        """
        latest = NEVER
        while self.order.get(left + right, NEVER) >= latest:
            a, b = (self.order[x] if len(x) > 1 else -1 for x in (left, right))
            if a == b == -1:
                return True
            if a > b:
                latest, left = a, self.halves(left)[1]
            else:  # of equal merges the left one comes first
                latest, right = b + 1, self.halves(right)[0]
        return False

    def add_last_pieces(self, word: str, last: list[str], numbers: list[int]) -> None:
        """Add the last piece of the encoding of each further prefix of the word to `last`, and its number to `numbers`."""
        known, pairs, longest = self.numbers, self.side_by_side, self.longest
        for end in range(len(last), len(word) + 1):
            for start in range(end - 1, (end - longest if end > longest else 0) - 1, -1):
                piece = word[start:end]
                number = known.get(piece)
                if number is None:
                    if start < end - 1:
                        continue
                    number = known[piece] = len(self.texts) + ord(piece)
                if start:
                    pair = numbers[start] << 32 | number
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.fits(last[start], piece)
                    if not fits:
                        continue
                last.append(piece)
                numbers.append(number)
                break
            else:
                raise AssertionError("some piece always fits: merging ends")

    def add_best_pieces(self, word: str, last: list[str], sums: list[float]) -> None:
        """Add the last piece of the best path to each further prefix of the word to `last`, and the path's sum to `sums`.

        Of equal paths, the one with the longest such piece.
        """
        for end in range(len(last), len(word) + 1):
            best, found = -float("inf"), ""
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                score = self.scores.get(piece, self.unknown if start == end - 1 else None)
                if score is not None and sums[start] + score > best:
                    best, found = sums[start] + score, piece
            last.append(found)
            sums.append(best)

    @staticmethod
    def shared_letters(words: list[str], most: int = 24) -> list[int]:
        """How many letters each word has in common with the one before it, counted up to `most`."""
        letters = np.array(words, f"U{most}").view(np.uint32).reshape(len(words), most)
        same = np.ones((len(words), most + 1), bool)
        same[:1], same[:, most] = False, False
        same[1:, :most] = letters[1:] == letters[:-1]
        return same.argmin(1).tolist()

    def encode_sorted(self, words: list[str]):
        """The ids of each of the sorted words."""
        last, values = [""], [0]  # last[i]: the last piece of the encoding of the first i letters
        add = self.add_best_pieces if self.scores else self.add_last_pieces
        for word, shared in zip(words, self.shared_letters(words)):
            del last[shared + 1 :], values[shared + 1 :]
            add(word, last, values)
            found, at = [], len(word)
            while at:
                piece = last[at]
                if piece in self.ids:
                    found.append(self.ids[piece])
                else:
                    found += [self.bytes[b] for b in reversed(piece.encode())]
                at -= len(piece)
            found.reverse()
            yield found

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that ids in a row stand for, `counts` ids each."""
        lengths = self.lengths[ids]
        data = self.spelled[spread(self.starts[ids], lengths)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(np.concatenate([[0], counts]))]
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def encoded(text: Column, model: str) -> Column:
    """The piece ids of each text; none for a null or empty one. A mark letter in a text counts as a space."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        marked = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        parts = [pieces_of(model).encode(*piece) for piece in pieces(marked)] or [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        return ragged(*(np.concatenate([p[k] for p in parts]) for k in (0, 1)))

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """The text that the ids of each row stand for."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(lists), 256):
            part = lists.slice(at, 256)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            out += pieces_of(model).decode(part.flatten().to_numpy(zero_copy_only=False), counts)
        return pa.array(out, pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, ids, n_pieces.

    Null and empty texts have no ids. Other columns are ignored; an empty table gives an empty result.
    """
    ids = docs.select("doc_id", encoded(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"))


def encode_and_check(docs: DataFrame, model: str) -> DataFrame:
    """As `encode_documents`, and whether decoding the ids gives the text back.

    Null and empty texts have no ids. Only a text with the mark letter itself doesn't come back
    whole. Other columns are ignored; an empty table gives an empty result.
    """
    ids = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), encoded(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), (decoded(F.col("ids"), model) == F.col("text")).alias("comes_back"))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_and_check(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path())
