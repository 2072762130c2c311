"""Near-duplicate documents, from collisions of MinHash signatures.

Two texts are linked if at least 75 percent of their distinct five-word shingles are common to both.

Texts with equal shingle sets are one class. Each class is posted under every pair of a signature
coordinate and its value. A value that one class alone has can't collide, so classes with fewer than
MATCHES other values are skipped, and the rest are posted under their rarest values only: all but
MATCHES - 1 of them, which any two classes with MATCHES collisions still meet under.

Postings are not expanded into pairs: classes that meet are a group led by the smallest class there
(see `set_links`). Members that are far from their leader meet again in smaller groups, under shingles
that the leader lacks. In a group only pairs with MATCHES collisions are compared whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import free_name
from tillwatch.llm.set_links import class_sets, classes_of, grouped, links, signed
from tillwatch.llm.words import MIX_A, mix
from tillwatch.plans.workspace import stored

SHINGLE_WORDS, LEAST_PERCENT = 5, 75
#: Signature coordinates, and how many of them two classes must have in common to be compared.
#: Two texts that are 75 percent alike miss that once in 26,000 times.
COORDINATES, MATCHES = 24, 9
SALTS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * MIX_A)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of several hash functions over the set."""
    return np.array([mix(shingles ^ salt).min() for salt in SALTS]) if len(shingles) else np.zeros(0, np.uint64)


def meetings(classes: DataFrame) -> DataFrame:
    """(node, leader): the classes that meet under a posting, each with the smallest class there."""
    posts = classes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    key = ["coordinate", "value"]
    shared = posts.groupBy(*key).agg(F.count(F.lit(1)).alias("posts")).where("posts > 1")
    rare_first = F.sort_array(F.collect_list(F.struct("posts", *key)))
    kept = posts.join(shared, key).groupBy("node").agg(rare_first.alias("posts")).where(F.size("posts") >= MATCHES)
    kept = stored(kept.select("node", F.explode(F.slice("posts", F.lit(1), F.size("posts") - (MATCHES - 1))).alias("post")).select("node", "post.coordinate", "post.value"), "postings")
    leaders = kept.groupBy(*key).agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    return kept.join(leaders, key).select("node", "leader").distinct()


def enough_matches(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each set of `a` and each of `b` have MATCHES coordinates in common."""
    left, right = (np.stack([signature(s) for s in x]) for x in (a, b))
    return sum((left[:, k, None] == right[None, :, k]).astype(np.int8) for k in range(COORDINATES)) >= MATCHES


def group_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked with by any chain), kept.

    A text of one to four words is one shingle. Null texts and texts without words are linked with
    nothing. Repeated rows are each returned, in one component. Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = stored(signed(docs, SHINGLE_WORDS, signature), "signatures")
    classes = classes_of(rows)
    meeting = stored(meetings(classes), "meetings")
    sets = stored(class_sets(docs, classes, meeting.select("node").distinct(), SHINGLE_WORDS), "shingle-sets")
    found = grouped(rows, classes, links(meeting, sets, LEAST_PERCENT, enough_matches, again=True))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with its own columns; repeated rows of one doc_id stay as they are."""
    name = free_name(docs, "kept_id")
    kept = group_near_copies(docs).where("kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col(name)), "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
