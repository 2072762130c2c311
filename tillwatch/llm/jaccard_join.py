"""Joins documents whose sets of word n-grams are nearly equal, by PartEnum signatures.

Sizes are cut into bands, so that two linked sets lie in the same band or in neighbouring ones; then at
most k features can be in only one of them, k following from the band. The domain of all features is
dealt into k // 2 + 1 partitions, so in some partition the two sets differ by one feature at most.
Each partition has three parts, and each choice of two of them gives a signature of the features
there: one choice leaves out the part with the difference. Linked sets therefore always share a
signature, and no link is lost. Sets that share one are a group (see `set_links`), led by the set
that meets most others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.set_links import class_sets, classes_of, grouped, links, signed
from tillwatch.llm.words import MIX_A, MIX_B, mix
from tillwatch.plans.workspace import stored

SHINGLE_WORDS, LEAST_PERCENT = 3, 90
PARTS = 3


@lru_cache(maxsize=4096)
def band_of(size: int, least_percent: int) -> tuple[int, int, int]:
    """The number of a size's band, its largest size, and that of the next band."""
    low, band = 1, 0
    while True:
        high = 100 * low // least_percent
        if size <= high:
            return band, high, 100 * (high + 1) // least_percent
        low, band = high + 1, band + 1


def part_enum(features: np.ndarray, least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """The signatures of a set of 64-bit features, for its own size band and for the next one."""
    if not len(features):
        return np.zeros(0, np.uint64)
    band, *largest = band_of(len(features), least_percent)
    spread, out = mix(features + MIX_A), []
    for number, high in enumerate(largest, band):
        differences = 2 * high * (100 - least_percent) // (100 + least_percent)
        if not differences:
            continue  # only equal sets are linked there
        partitions = differences // 2 + 1
        cells = np.zeros(partitions * PARTS, np.uint64)
        np.add.at(cells, (features % np.uint64(len(cells))).astype(np.int64), spread)
        cells = cells.reshape(partitions, PARTS)
        pairs = np.stack([cells[:, (k + 1) % PARTS] + cells[:, (k + 2) % PARTS] * MIX_B for k in range(PARTS)], 1)
        place = np.arange(pairs.size, dtype=np.uint64) + (np.uint64(number) << np.uint64(40))
        out.append(mix(pairs.ravel() + mix(place + MIX_B)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def meetings(classes: DataFrame) -> DataFrame:
    """(node, leader): the sets that share a signature, each with the one there that meets most others."""
    posts = classes.select("node", F.explode("signature").alias("value")).repartition("value")
    shared = posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posts = stored(posts.join(shared, "value"), "shared-signatures")
    met = posts.groupBy("node").agg(F.sum("n").alias("met"))
    ranked = posts.select("node", "value").join(met, "node")
    leaders = ranked.groupBy("value").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    return posts.join(leaders, "value").select("node", "leader").distinct()


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked with by any chain).

    Documents are linked if LEAST_PERCENT of their distinct n-grams of SHINGLE_WORDS words are common to
    both, A-Z counting as a-z. A shorter text is one n-gram. Null texts and texts without words are
    linked with nothing. Repeated rows are each returned, in one component. Other columns are ignored;
    an empty table gives an empty result.
    """
    rows = stored(signed(docs, SHINGLE_WORDS, part_enum), "ngram-signatures")
    classes = classes_of(rows)
    meeting = stored(meetings(classes), "ngram-meetings")
    sets = stored(class_sets(docs, classes, meeting.select("node").distinct(), SHINGLE_WORDS), "ngram-sets")
    return grouped(rows, classes, links(meeting, sets, LEAST_PERCENT))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
