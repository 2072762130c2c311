"""Joined documents against a comparison of all pairs, over made-up texts."""

import random
import re

import numpy as np

from tillwatch.llm import set_links
from tillwatch.llm.jaccard_join import join_similar, part_enum
from tillwatch.llm.near_dedup import group_near_copies


def components(texts, size, percent):
    """The first text that chains of similar texts reach from each, and the size of each one's set."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    while (new := [min([root[i]] + [root[j] for j in linked[i]]) for i in range(len(sets))]) != root:
        root = new
    return root, [*map(len, sets)]


def edited(rng, words, text, most):
    parts = text.split(" ")
    for _ in range(rng.randint(0, most)):
        parts[rng.randrange(len(parts))] = rng.choice(words)
    return " ".join(parts)


def some_texts(rng):
    words = ["".join(rng.choices("abcdefgé", k=5)) for _ in range(900)]
    base = [" ".join(rng.choices(words, k=n)) for n in [1, 2, 3, 9, 12, 13, 20, 40, 80, 150, 400, 900, 900]]
    near = [edited(rng, words, text, max(1, len(text) // 300)) for text in base for _ in range(12)]
    return [None, "", " \n"] + base + near + [near[50].upper(), near[60].replace(" ", "\t "), near[70]]


def test_joined_documents_equal_a_comparison_of_all_pairs(spark):
    texts = some_texts(random.Random(7))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(5, texts[5], 0, "x")], "doc_id long, text string, node int, leader string").repartition(5)
    found = join_similar(docs).collect()
    root, sizes = components(texts, 3, 90)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((i, sizes[i], root[i]) for i in [*range(len(texts)), 5])
    assert join_similar(docs.limit(0)).count() == 0


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(1)
    for size in [9, 10, 11, 19, 20, 57, 200, 1000]:
        for _ in range(60):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            b = a[rng.permutation(len(a))[: len(a) - rng.integers(0, size // 10 + 1)]]
            b = np.concatenate([b, rng.integers(0, 1 << 63, rng.integers(0, size // 15 + 1)).astype(np.uint64)])
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common) and len(a) != common:
                assert len(np.intersect1d(part_enum(a), part_enum(b)))


def test_small_blocks_lose_no_link(spark, monkeypatch):
    """Both kinds of joins with blocks of a few sets, on a chain of edits and texts that are half alike."""
    monkeypatch.setattr(set_links, "BLOCK_SETS", 3)
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 1500)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(900)]
    chain = [" ".join(rng.choices(words, k=150))]
    for _ in range(25):
        chain.append(edited(rng, words, chain[-1], 6))
    half = [chain[0][:450] + " " + " ".join(rng.choices(words, k=75)) for _ in range(25)]
    texts = chain + half
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for find, size, percent in ((join_similar, 3, 90), (group_near_copies, 5, 75)):
        assert [r.component_id for r in sorted(find(docs).collect(), key=lambda r: r.doc_id)] == components(texts, size, percent)[0]
