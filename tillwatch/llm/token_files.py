"""Token ids of a corpus in compressed shards with random access, by Re-Pair.

Frequent pairs of adjacent ids are replaced by new symbols, then frequent pairs of what is left, and
so on until no pair is frequent. A shard holds the rules, the length that each rule's symbol expands to, and the documents'
symbols. Pairs never span two documents, so one document can be read without the others.

A shard is a row of a Parquet table, so Spark commits it whole and any storage can hold it. Its
columns, with all numbers as little-endian 32-bit integers in the binary ones:

    part, shard    place of the shard: parts, and shards within a part, ascend in doc_id
    first_symbol   the symbol of the first rule; lower symbols are token ids
    rules          the two symbols that each rule stands for, which are ids or earlier rules' symbols
    expansions     the number of ids that each rule stands for
    symbols        the documents' symbols, one document after the other
    doc_ids        the documents
    ends           where each document ends in `symbols`
    tokens         the number of ids of each document
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm.batches import WordIds
from tillwatch.llm.words import BASE, SPACE_BYTES, cut_texts, find_words, pieces
from tillwatch.plans.workspace import fresh_path

SHARD_TOKENS = 1 << 20
#: A pair is replaced if it occurs at least so often in its shard.
LEAST_COUNT = 64
SLOT_BITS = 20
#: No apostrophe, as in "it's", and none of the marks of special tokens, as in "<|endoftext|>".
MARKS = b'.,;:!?$#*%&()"/-'
MARK_BYTES = np.isin(np.arange(256), list(MARKS))
LETTER_BYTES = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)
SHARD = "part int, shard int, first_symbol int, rules binary, expansions binary, symbols binary, doc_ids array<bigint>, ends array<int>, tokens array<int>"


def slot_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, symbols, ends of the documents in symbols). `ends`: of the documents in ids, none empty."""
    symbols, last = ids.astype(np.int64), np.zeros(len(ids), bool)
    last[ends - 1] = True  # of a document
    rules, next_symbol = [np.zeros((0, 2), np.int64)], first_symbol
    fresh = np.ones(len(ids), bool)  # other symbols aren't in frequent pairs with each other, and never will be
    while True:
        at = np.flatnonzero((fresh[:-1] | fresh[1:]) & ~last[:-1])
        pairs = symbols[at] << 32 | symbols[at + 1]
        found, counts = np.unique(pairs, return_counts=True)
        found = found[counts >= LEAST_COUNT]
        if not len(found):
            break
        slots = np.zeros(1 << SLOT_BITS, np.int32)  # of pairs that meet in a slot, the last one counts
        slots[slot_of(found)] = np.arange(len(found))
        met = np.zeros(1 << SLOT_BITS, bool)  # the others wait for the next round
        met[slot_of(found[slots[slot_of(found)] != np.arange(len(found))])] = True
        slot = slot_of(pairs)
        rule = slots[slot]
        hit = found[rule] == pairs
        fresh[:] = False
        fresh[at[met[slot]]] = True
        # Of hits that overlap, every other one counts, from the left.
        at, rule = at[hit], rule[hit]
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, order))
        chosen = (order - run) % 2 == 0
        at = at[chosen]
        symbols[at] = next_symbol + rule[chosen]
        last[at], fresh[at] = last[at + 1], True
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last, fresh = symbols[stay], last[stay], fresh[stay]
        rules.append(np.stack([found >> 32, found & 0xFFFFFFFF], 1))
        next_symbol += len(found)
    return np.concatenate(rules).astype("<i4"), symbols.astype("<i4"), np.flatnonzero(last) + 1


def expansions(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The number of ids that each rule's symbol stands for."""
    lengths, before = np.ones(len(rules), np.int64), None
    while before is None or (lengths != before).any():  # a rule uses earlier rules' symbols only
        before = lengths
        lengths = np.where(rules >= first_symbol, before[np.maximum(rules - first_symbol, 0)], 1).sum(1) if len(rules) else before
    return lengths.astype("<i4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(rules) and (big := symbols >= first_symbol).any():
        out = np.repeat(symbols, 1 + big)
        at = np.flatnonzero(big) + np.arange(big.sum())
        pair = rules[symbols[big] - first_symbol]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand_all(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """As `expand`, for a whole shard: each rule is expanded once. `lengths`: the rules' expansions."""
    ids = np.concatenate([np.arange(first_symbol), expand(np.arange(first_symbol, first_symbol + len(rules)), rules, first_symbol)])
    lengths = np.concatenate([np.ones(first_symbol, np.int64), lengths])
    starts, sizes = np.cumsum(lengths) - lengths, lengths[symbols]
    shift = starts[symbols] - (np.cumsum(sizes) - sizes)
    return ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=2)
def encoder_of(path: str) -> tuple[WordIds, int]:
    """Ids by distinct parts of words, which the vocabulary never joins (see `encode_texts`); and the number of ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer = Tokenizer.from_file(path)
    between, text = next((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)

    def encode(words: list[bytes]) -> Iterator[list[int]]:
        """Many words at once, with a special token between them."""
        for at in range(0, len(words), 4096):
            some = [w.decode() for w in words[at : at + 4096]]
            ids = tokenizer.encode_batch_fast([text.join(some)], add_special_tokens=False)[0].ids
            cuts = np.flatnonzero(np.array(ids) == between).tolist()
            if len(cuts) == len(some) - 1:
                yield from (ids[a:b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(ids)]))
            else:  # a word has the special token's text in it
                yield from (e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False))

    return WordIds(encode), tokenizer.get_vocab_size()


def encode_texts(encoder: WordIds, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts of a piece in a row, and how many each has.

    The vocabulary splits texts at ASCII white space, and where an ASCII letter meets one of MARKS.
    """
    solid = ~SPACE_BYTES[data]
    words = find_words(data, bounds)
    word_ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    data = data[solid]
    letter, mark = LETTER_BYTES[data], MARK_BYTES[data]
    cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
    meet, first = cut_texts(np.concatenate([word_ends, cuts]), word_ends[words.first])
    return encoder(data, meet, first)


def write_shards(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encode the documents and write them in ascending doc_id order, with `end_id` after each.

    Null and empty texts have only the end id. A null doc_id comes first. Repeated rows are written
    each; other columns are ignored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, first_symbol), part = encoder_of(vocabulary), TaskContext.get().partitionId()
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        number = 0

        def shard() -> pa.RecordBatch:
            ids, counts = (np.concatenate([h[k] for h in held]) for k in (1, 2))
            rules, symbols, ends = compress(ids, np.cumsum(counts), first_symbol)
            row = [part, number, first_symbol, rules.tobytes(), expansions(rules, first_symbol).tobytes(), symbols.tobytes(), [i for h in held for i in h[0]], ends, counts]
            kinds = [pa.int32()] * 3 + [pa.binary()] * 3 + [pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], [x.split()[0] for x in SHARD.split(", ")])

        for batch in batches:
            doc_ids, at = batch.column("doc_id").to_pylist(), 0
            for data, bounds in pieces(batch.column("text")):
                ids, counts = encode_texts(encoder, data, bounds)
                counts = counts + 1
                whole = np.full(counts.sum(), end_id, np.int32)
                inside = np.ones(len(whole), bool)
                inside[np.cumsum(counts) - 1] = False
                whole[inside] = ids
                held.append((doc_ids[at : at + len(counts)], whole, counts))
                at += len(counts)
                if sum(len(h[1]) for h in held) >= SHARD_TOKENS:
                    yield shard()
                    held, number = [], number + 1
        if held:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from its shard: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row per writing task
    parts = parts.select("part", earlier(Window.partitionBy(F.lit(0)).orderBy("part")).alias("before"))
    starts = sizes.withColumn("within", earlier(Window.partitionBy("part").orderBy("shard"))).join(parts, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[k], "<i4") for k in ("rules", "expansions", "symbols"))
                ids = expand_all(symbols, rules.reshape(-1, 2), lengths, row["first_symbol"]).astype("<u4")
                ends = np.cumsum(row["tokens"])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
                columns = [[row["part"]] * len(ends), [row["shard"]] * len(ends), row["doc_ids"], ends - row["tokens"], row["tokens"], sums]
                kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    found = shards.mapInArrow(documents, "part int, shard int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def read_document(shard: dict, doc_id: int) -> np.ndarray:
    """The ids of one document of a shard, without expanding the others."""
    at = shard["doc_ids"].index(doc_id)
    start = shard["ends"][at - 1] if at else 0
    symbols = np.frombuffer(shard["symbols"], "<i4")[start : shard["ends"][at]]
    return expand(symbols, np.frombuffer(shard["rules"], "<i4").reshape(-1, 2), shard["first_symbol"])


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as compressed shards, and lists what the shards hold."""
    path = fresh_path(spark, "token-shards")
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_shards(spark, path)
