"""Documents as sets of shingles, and the links between sets that are similar enough.

Texts with equal sets are one class, a node. Nodes that may be similar meet in groups, each with a
leader. A group is never expanded into pairs: members are compared with the leader, which links most
near copies. Of those it doesn't link, members with much that the leader lacks can only be linked with
members that have some of the same, so they may meet again under that (see `met_again`). The rest are
compared with the others in blocks of bounded size, as products of matrices. Blocks return a spanning
forest of their links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import ragged
from tillwatch.llm.components import connected_components
from tillwatch.llm.words import HASHED_BYTES, MIX_A, find_words, mix, pieces, shingle_hashes, word_hashes
from tillwatch.plans.workspace import stored

#: A side of a block has so many sets and shingles at most, but for a single larger set.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000
DIGEST_SALTS = mix(np.arange(1, 3, dtype=np.uint64) * MIX_A)


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z as a-z."""
    for data, bounds in pieces(texts, HASHED_BYTES):
        words = find_words(data, bounds)
        hashes = word_hashes(words, lower=True)
        for a, b in zip(words.first, words.first[1:]):
            yield np.unique(shingle_hashes(hashes[a:b], words_each))


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return tuple(int(np.add.reduce(mix(shingles + salt)).view(np.int64)) for salt in DIGEST_SALTS)


def signed(docs: DataFrame, words_each: int, signature: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """doc_id, n_shingles, d1, d2 (the digest of the shingle set) and signature of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *digest(s), signature(s)) for s in shingle_sets(batch.column("text"), words_each)]
            sizes, d1, d2, signatures = zip(*rows) if rows else [()] * 4
            values = np.concatenate([np.zeros(0, np.uint64), *signatures]).view(np.int64)
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, d1, d2)), ragged(values, np.array([*map(len, signatures)], np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "d1", "d2", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, signature array<bigint>")


def classes_of(rows: DataFrame) -> DataFrame:
    """node, d1, d2, first_doc and signature of each distinct set that isn't empty."""
    classes = rows.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("first_doc"), F.first("signature").alias("signature"))
    return stored(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")


def class_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame, words_each: int) -> DataFrame:
    """(node, shingles) of the given classes, computed again from one of each class's texts."""
    wanted = classes.join(nodes, "node").select("node", "first_doc", "d1", "d2")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words_each))
            own = [digest(s) == d for s, d in zip(found, zip(*(batch.column(c).to_pylist() for c in ("d1", "d2"))))]  # a doc_id may have several texts
            kept = [s for s, o in zip(found, own) if o]
            yield pa.RecordBatch.from_arrays([batch.column("node").filter(pa.array(own, pa.bool_())), ragged(np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64), np.array([*map(len, kept)], np.int64))], ["node", "shingles"])

    return texts.select("node", "text", "d1", "d2").mapInArrow(sets, "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of each set of `a` with each of `b`, as a product of 0/1 matrices."""
    flat = [np.concatenate(x) for x in (a, b)]
    row = [np.repeat(np.arange(len(x)), [*map(len, x)]) for x in (a, b)]
    shared = np.intersect1d(*flat)
    total = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), 4096):
        part, sides = shared[at : at + 4096], []
        for values, rows, n in zip(flat, row, total.shape):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            side = np.zeros((n, len(part)), np.float32)
            side[rows[hit], place[hit]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) links that keep rows and columns connected as the whole matrix does."""
    out, free_rows, free_columns = [], linked.any(1), linked.any(0)
    for start in range(len(linked)):
        if not free_rows[start]:
            continue
        free_rows[start], rows = False, [start]
        while rows:
            row = rows.pop()
            for column in np.flatnonzero(linked[row] & free_columns):
                free_columns[column] = False
                out.append((row, column))
                more = np.flatnonzero(linked[:, column] & free_rows)
                free_rows[more] = False
                out += [(r, column) for r in more]
                rows += [*more]
    return out


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray], least_percent: int, likely: Callable | None = None) -> np.ndarray:
    """Whether each set of `a` and each of `b` have `least_percent` of their union in common.

    `likely` may rule pairs out beforehand: only sets with a likely partner are compared whole.
    """
    linked = np.ones((len(a), len(b)), bool) if likely is None else likely(a, b)
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    if len(rows):
        both = common([a[i] for i in rows], [b[j] for j in columns])
        union = np.array([len(a[i]) for i in rows])[:, None] + np.array([len(b[j]) for j in columns]) - both
        linked[np.ix_(rows, columns)] &= 100 * both >= least_percent * union
    return linked


def met_again(members: DataFrame) -> DataFrame:
    """(node, leader): smaller groups, of the members of a group that have a shingle in common which its leader lacks.

    A set linked with x lacks at most a share of x's shingles, `spare`. If x has more than that beyond
    the leader's, it is `apart`: every set linked with it has some of them too, and the first one in
    common is among the first `spare` + 1 of both. Texts that only have a template in common with each
    other therefore part here, however many they are.
    """
    split = members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.bool_or("apart").alias("any")).where("n > 1 and any").select("leader")
    posts = members.join(split, "leader", "left_semi").select("node", "leader", "apart", F.explode("beyond").alias("shingle"))
    key = ["leader", "shingle"]
    shared = posts.groupBy(*key).agg(F.min("node").alias("first"), F.max("node").alias("last"), F.bool_or("apart").alias("any")).where("any and first < last")
    return posts.join(shared.select(*key, "first"), key).select("node", F.col("first").alias("leader")).distinct()


def links(meeting: DataFrame, sets: DataFrame, least_percent: int, likely: Callable | None = None, again: bool = False) -> DataFrame:
    """Links (a, b) that connect all nodes that chains of links connect.

    meeting: (node, leader), a leader being a member of its own group; sets: (node, shingles).
    again: let members that are far from their leader meet in smaller groups before blocks are made.
    """
    other = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others"))
    both = F.size(F.array_intersect("shingles", "others"))
    near = 100 * both >= least_percent * (F.size("shingles") + F.size("others") - both)
    with_leader = meeting.where("node != leader").join(sets, "node").join(other, "leader")
    columns = ["node", "leader", near.alias("near"), F.size("shingles").cast("long").alias("size")]
    if again:
        spare = F.floor(F.size("shingles") * (100 - least_percent) / 100).cast("int")
        beyond = F.slice(F.sort_array(F.array_except("shingles", "others")), F.lit(1), spare + 1)
        columns += [beyond.alias("beyond"), (F.size("shingles") - both > spare).alias("apart")]
    members = stored(with_leader.select(*columns), "leader-links")
    if again:
        closer = links(stored(met_again(members), "smaller-groups"), sets, least_percent, likely)
        return closer.union(block_links(members.where("not apart"), sets, least_percent, likely))
    return block_links(members, sets, least_percent, likely)


def block_links(members: DataFrame, sets: DataFrame, least_percent: int, likely: Callable | None) -> DataFrame:
    """The links with leaders, and a forest of those between members of a group of which one isn't linked with its leader.

    members: (node, leader, near: whether the two are linked, size).
    """
    # Blocks: each member not linked with its leader meets all others, but not the leader again.
    blocks_of = lambda side: F.greatest(F.ceil(F.count_if(side) / BLOCK_SETS), F.ceil(F.sum(F.when(side, F.col("size")).otherwise(0)) / BLOCK_SHINGLES))
    counts = members.groupBy("leader").agg(blocks_of(F.col("near")).alias("near_blocks"), blocks_of(~F.col("near")).alias("far_blocks"), F.count(F.lit(1)).alias("n")).where("far_blocks > 0 and n > 1")
    placed = members.join(counts.drop("n"), "leader").withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("near"), F.col("near_blocks")).otherwise(F.col("far_blocks"))))
    every = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    place = lambda left, far, near, other: F.struct(F.lit(left).alias("left"), far.alias("far"), F.lit(near).alias("near_side"), other.alias("other"))
    as_left = F.concat(F.transform(every(F.col("near_blocks")), lambda i: place(True, F.col("own"), True, i)), F.transform(every(F.col("far_blocks")), lambda i: place(True, F.col("own"), False, i)))
    as_right = lambda near: F.transform(every(F.col("far_blocks")), lambda i: place(False, i, near, F.col("own")))
    places = F.when(F.col("near"), as_right(True)).otherwise(F.concat(as_left, as_right(False)))
    blocks = placed.select("node", "leader", F.explode(places).alias("place")).select("node", "leader", "place.*").where("near_side or far <= other")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sides = [block[block["left"]], block[~block["left"]]]
        if not all(map(len, sides)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = ([np.asarray(s, np.int64).view(np.uint64) for s in side["shingles"]] for side in sides)
        nodes = [side["node"].to_numpy() for side in sides]
        found = [(nodes[0][i], nodes[1][j]) for i, j in forest(similar_pairs(a, b, least_percent, likely))]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    found = blocks.join(sets, "node").groupBy("leader", "far", "near_side", "other").applyInPandas(compare, "a bigint, b bigint")
    return members.where("near").select(F.col("node").alias("a"), F.col("leader").alias("b")).union(found)


def grouped(rows: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that chains of the links `found` reach) of each document."""
    components = connected_components(found)
    placed = classes.select("d1", "d2", "node", "first_doc").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    ids = placed.join(first, "component").select("d1", "d2", "component_id")
    worded = rows.where("n_shingles > 0").join(ids, ["d1", "d2"]).select("doc_id", "n_shingles", "component_id")
    return worded.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
