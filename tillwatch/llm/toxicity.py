"""Toxicity scores from a convolutional text classifier, trained on all labelled documents.

A word's embedding is the sum of rows that hashes of it and of its stem pick from small tables, so
that two words rarely share all of theirs. Filters of several widths slide over the words; each keeps its
greatest response in the text, and a logistic layer turns those into a score.

Training goes in rounds. In each, the documents of the round are dealt into parts, every part goes on
learning from the same network in a task of its own, and the mean of their changes makes the next one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.words import find_words, pieces, word_hashes
from tillwatch.plans.workspace import stored

#: Words are runs of letters; ASCII bytes that aren't letters lie between them.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Size of the set of bits that `perhaps_among` gives each task (8 MB). It lets through one in 15 other rows at four million ids.
ID_BITS = 1 << 26


@dataclass(frozen=True)
class Settings:
    """Sizes of the network and the pace at which it learns."""

    tables: int = 4
    rows: int = 1 << 14
    size: int = 8
    stem_bytes: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 6
    #: Every document is learned from in one round at least, and in more while all of them together are fewer than `lessons`.
    rounds: int = 8
    lessons: int = 32_000
    #: A part has about so many documents, or fewer if they are long.
    part_documents: int = 4000
    part_bytes: int = 16 << 20
    #: Words in fewer texts of a part are left out while learning, so that they aren't learned by heart.
    least_texts: int = 4
    rate: float = 0.3
    momentum: float = 0.9
    batch: int = 64


def word_rows(data: np.ndarray, bounds: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each word, the last for its stem, and the first word of each text."""
    words = find_words(data, bounds, BETWEEN)
    hashes, bits = word_hashes(words, lower=True), np.uint64(20)
    stems = word_hashes(replace(words, ends=np.minimum(words.ends, words.starts + s.stem_bytes)), lower=True)
    picks = [*(hashes >> (bits * np.uint64(k)) for k in range(s.tables - 1)), stems]
    return np.stack([(x & np.uint64(s.rows - 1)).astype(np.int64) + k * s.rows for k, x in enumerate(picks)], 1), words.first


class Network:
    def __init__(self, s: Settings, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.s = s
        self.weights = {"words": rng.normal(0, 0.01, (s.tables * s.rows, s.size)).astype(np.float32), "out": rng.normal(0, 0.3, len(s.widths) * s.filters).astype(np.float32), "bias": np.zeros(1, np.float32)}
        for w in s.widths:
            self.weights[f"filter{w}"] = rng.normal(0, 0.3, (w, s.size, s.filters)).astype(np.float32)

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's greatest response in each text (0 if none is above), where it is, and the words' embeddings."""
        s, n = self.s, len(first) - 1
        words = self.weights["words"][rows].sum(1)
        best, where = np.zeros((n, len(s.widths) * s.filters), np.float32), np.full((n, len(s.widths) * s.filters), -1)
        counts = np.diff(first)
        for k, w in enumerate(s.widths):
            long = np.flatnonzero(counts >= w)
            if not len(long):
                continue
            span = len(words) - w + 1
            parts = words @ np.concatenate(self.weights[f"filter{w}"], 1)
            response = sum(parts[i : i + span, i * s.filters : (i + 1) * s.filters] for i in range(w))
            inside = np.ones(span, bool)
            for i in range(1, w):  # windows that run into the next text
                over = first[1:-1] - i
                inside[over[(over >= 0) & (over < span)]] = False
            response[~inside] = -np.inf
            top = np.maximum.reduceat(response, first[long])
            columns = slice(k * s.filters, (k + 1) * s.filters)
            best[long, columns] = np.maximum(top, 0)
            if self.learning:
                for text, t in zip(long, top):
                    own = response[first[text] : min(first[text + 1], span)]
                    where[text, columns] = np.where(t > 0, first[text] + own.argmax(0), -1)
        return best, where, words

    learning = False

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        best = self.pooled(rows, first)[0]
        return 1 / (1 + np.exp(-(best @ self.weights["out"] + self.weights["bias"][0]).astype(np.float64)))

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        s, w = self.s, self.weights
        best, where, words = self.pooled(rows, first)
        error = (1 / (1 + np.exp(-(best @ w["out"] + w["bias"][0]))) - labels).astype(np.float32) / len(labels)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["out"], out["bias"][0] = error @ best, error.sum()
        for k, width in enumerate(s.widths):
            for f in range(s.filters):
                at = where[:, k * s.filters + f]
                hit = np.flatnonzero(at >= 0)
                back = error[hit] * w["out"][k * s.filters + f]
                for i in range(width):
                    out[f"filter{width}"][i, :, f] += back @ words[at[hit] + i]
                    np.add.at(out["words"], rows[at[hit] + i], (back[:, None] * w[f"filter{width}"][i, :, f])[:, None, :])
        return out

    def learn(self, texts: pa.Array, labels: np.ndarray, seed: int = 1) -> None:
        """One pass of gradient descent with momentum over shuffled batches; the same texts in the same order give the same network.

        Steps are in proportion to the gradient, so words that many texts share outweigh rare ones.
        """
        s = self.s
        found = [word_rows(*piece, s) for piece in pieces(texts)]
        each = [rows[a:b] for rows, first in found for a, b in zip(first, first[1:])]
        texts_with = np.bincount(np.concatenate([np.zeros(0, int), *(np.unique(rows[:, 0]) for rows in each)]), minlength=s.rows)
        each = [rows[texts_with[rows[:, 0]] >= s.least_texts] for rows in each]
        pace = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.random.default_rng(seed).permutation(len(each))
        self.learning = True
        for at in range(0, len(order), s.batch):
            some = order[at : at + s.batch]
            rows = np.concatenate([each[i] for i in some])
            if not len(rows):
                continue
            first = np.cumsum([0, *(len(each[i]) for i in some)])
            for k, g in self.gradients(rows, first, labels[some]).items():
                pace[k] *= s.momentum
                pace[k] -= s.rate * g
                self.weights[k] += pace[k]
        self.learning = False


def learned_together(network: Network, texts: DataFrame, number: int) -> dict[str, np.ndarray]:
    """The network's weights after each part of (part, doc_id, text, toxic) went on from them: their mean, weighted by documents."""

    def learn(part: pa.Table) -> pa.Table:
        part, own = part.sort_by([("doc_id", "ascending"), ("text", "ascending")]), Network(network.s)
        own.weights = {k: v.copy() for k, v in network.weights.items()}
        own.learn(part["text"].cast(pa.large_string()).combine_chunks(), part["toxic"].to_numpy().astype(np.float32), number)
        # Unchanged weights are zeros here, which take no room in a shuffle.
        changes = [(own.weights[k] - v).tobytes() for k, v in network.weights.items()]
        return pa.table({"part": [part["part"][0].as_py()] * len(changes), "name": list(network.weights), "documents": [len(part)] * len(changes), "change": pa.array(changes, pa.binary())})

    def mean(parts: pa.Table) -> pa.Table:
        total, documents = 0.0, 0
        for row in parts.sort_by("part").to_batches(max_chunksize=1):
            count = row["documents"][0].as_py()
            total, documents = total + count * np.frombuffer(row["change"][0].as_buffer(), np.float32).astype(np.float64), documents + count
        return pa.table({"name": parts["name"][:1], "change": pa.array([(total / documents).astype(np.float32).tobytes()], pa.binary())})

    changes = texts.groupBy("part").applyInArrow(learn, "part bigint, name string, documents bigint, change binary")
    found = {r.name: np.frombuffer(r.change, np.float32) for r in changes.groupBy("name").applyInArrow(mean, "name string, change binary").collect()}
    return {k: v + found[k].reshape(v.shape) if k in found else v for k, v in network.weights.items()}


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is among the distinct ones of `ids`, and a few others; no text is moved to find them.

    Each id sets one bit of a set of fixed size, picked by a hash.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS))
    group, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    sets = ids.select(group.alias("_group"), bit.alias("_bit")).repartition("_group").groupBy("_group").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(sets), (F.col("_group") == group) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> tuple[Network, dict[str, float]]:
    """The network, and for each language the score from which a document counts as toxic.

    Learns from every labelled document; the same ones give the same network, however they are stored.
    A language's threshold is the thousandth that cuts off its toxic from its clean labelled documents best.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    own = perhaps_among(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang"), known)
    texts = stored(own.join(known, "doc_id"), "labelled-texts")
    count, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    network = Network(settings)
    if not count:
        return network, {}
    times = min(settings.rounds, -(-settings.lessons // count))
    share = times / settings.rounds
    parts = max(1, round(count * share / settings.part_documents), round(size * share / settings.part_bytes))
    for number in range(settings.rounds):
        now = F.pmod(F.lit(number) - F.xxhash64("doc_id") % settings.rounds, F.lit(settings.rounds)) < times
        part = F.pmod(F.xxhash64("doc_id", F.lit(number)), F.lit(parts)).alias("part")
        network.weights = learned_together(network, texts.where(now).select(part, "doc_id", "text", "toxic"), number)
    return network, language_thresholds(texts, network)


def language_thresholds(texts: DataFrame, network: Network) -> dict[str, float]:
    """For each language of (text, lang, toxic), the middle one of the cuts that set most texts right."""
    steps = 1000
    step = F.floor(scorer(network)(F.col("text")) * steps).cast("int").alias("step")
    counts = texts.where("lang <> ''").select("lang", "toxic", step).groupBy("lang", "toxic", "step").count().collect()
    found: dict[str, np.ndarray] = {}
    for r in counts:
        found.setdefault(r.lang, np.zeros((2, steps + 1), np.int64))[r.toxic, r.step] = r["count"]
    thresholds = {}
    for lang, (clean, toxic) in sorted(found.items()):
        right = toxic[::-1].cumsum()[::-1] + clean.cumsum() - clean
        thresholds[lang] = float(np.median(np.flatnonzero(right == right.max()))) / steps
    return thresholds


def scorer(network: Network):
    """The function that scores a column of texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(network.scores(*word_rows(*piece, network.s)) for piece in pieces(texts))]))

    return score.asNondeterministic()


def score_documents(docs: DataFrame, network: Network, thresholds: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, score, and flagged by its language's threshold (0.5 for unknown ones).

    The score depends on the text alone. Null and empty texts get the score of a text without any
    response. Repeated rows are scored each; other columns are ignored. An empty table gives an empty result.
    """
    limits = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair)) if thresholds else F.create_map(F.lit(""), F.lit(0.5))
    out = docs.select("doc_id", scorer(network)(F.col("text")).alias("score"), F.coalesce(F.try_element_at(limits, F.col("lang")), F.lit(0.5)).alias("limit"))
    return out.select("doc_id", "score", (F.col("score") >= F.col("limit")).alias("flagged"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, from a network trained on four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_documents(docs, *train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
