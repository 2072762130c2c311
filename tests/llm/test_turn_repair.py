"""Repaired conversations against a search over all edits, on made-up chats."""

import hashlib
import heapq
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillwatch.llm import turn_repair
from tillwatch.llm.turn_repair import CUT, FINE, UNUSABLE, repair_conversations, repair_report, repaired_messages


def plain_repair(rows):
    """(faults, cost, audit, repaired) of rows (role, text): cheapest first, then by audit."""
    seen, faults = set(), []
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append(UNUSABLE if not solid or (role, text) in seen else FINE if solid[-1] in ".!?" else CUT)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, said = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, "\n".join(said)
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*said, f"{role}:")))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, said))
            if faults[at] != UNUSABLE:
                extra, (own, text) = 3 * (faults[at] == CUT), rows[at]
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (own[:1] or "-"), (*said, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + role[0], (*said, f"{role}:{text}")))


def chats(rng, lengths):
    for conv, length in enumerate(lengths):
        for turn in range(length):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.7 else rng.choice(["system", "user", "assistant", "tool", "", " "])
            yield conv, turn + (turn > 3), role, rng.choice([f"Made up {turn}.", f"Made up {turn}!\n", "cut off", "Again?", " ", ""])


def check(spark, rows, partitions):
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, place string").repartition(partitions)
    repaired = turn_repair.stored(repair_conversations(messages))
    found = {r.conv_id: r for r in repair_report(repaired).collect()}
    said = repaired_messages(repaired).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "part", "role", "text"))).alias("said"))
    said = {r.conv_id: "\n".join(f"{m.role}:{m.text}" for m in r.said) for r in said.collect()}
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv]
        faults, cost, audit, text = plain_repair([r[2:] for r in own])
        got = found[conv]
        assert (got.cost, got.audit) == (cost, audit), (conv, own)
        assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest() and said.get(conv, "") == text
        assert got.blank + got.duplicate == faults.count(UNUSABLE) and got.truncated == faults.count(CUT)
        assert got.gaps == own[-1][1] - own[0][1] + 1 - len(own)
        assert got.illegal == sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(4)
    check(spark, list(chats(rng, [rng.randint(1, 9) for _ in range(300)])), 3)


def test_a_conversation_across_many_partitions(spark):
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, list(chats(random.Random(5), [2, 400, 3, 1])), 4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_odd_rows(spark):
    rows = [(None, None, "user", "Hi."), (None, 1, None, "Text."), (1, 2, "user", None), (1, None, "assistant", "First."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in repair_report(repair_conversations(messages)).collect()}
    assert (found[None].audit, found[None].cost, found[None].gaps) == ("KR", 3, 0)
    assert (found[1].blank, found[1].duplicate, found[1].gaps, found[1].cost) == (1, 1, 0, 14)
    assert repair_report(repair_conversations(messages.limit(0))).count() == 0


def test_a_very_long_piece():
    codes = np.random.default_rng(0).integers(0, 12, 200_000)
    found = turn_repair.Search(codes, np.array([0, len(codes)]))
    letters, states, inserts = found.walk(np.array([0]), np.array([3]))
    prices = np.array([4, 0, 0, 3])[letters] + 3 * inserts + 3 * ((codes % 3 == CUT) & (letters != 0))
    assert prices.sum() == found.costs[0, 3, 0]
