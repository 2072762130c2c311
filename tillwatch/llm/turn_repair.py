"""Repairs conversations whose turns are damaged, by the cheapest edits.

A repaired conversation has an optional system message, then pairs of a user's and an assistant's
message; or nothing. Blank and repeated messages must go. Other messages are kept (free, or
CUT_COST if their text breaks off), given another role, or deleted; empty messages may be inserted.
The edits' letters in order are the conversation's audit. Of equally cheap repairs the one with the
least audit is taken.

The search runs over one byte per message; texts join its result at the end. Messages are put in
order by a range partitioning, which may split a long conversation into pieces. For every piece the
costs between all roles before and after it are found, backwards from its end. Nodes (a message and
the role before it) are then ranked by the next 1, 2, 4, ... letters of their cheapest way on: the
rank of twice the length is that of the node's own rank and of the rank where its pointer leads, and
the pointer is followed twice. The final ranks compare whole audits, and the least path is read off
through the doubled pointers. Pieces of one conversation are chained by their costs and ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.plans.workspace import stored

ROLES = ("system", "user", "assistant")
#: Letters of the edits in their order: Delete, Insert, Keep, Rerole.
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 4, 3, 3, 3
FINE, UNUSABLE, CUT = range(3)
#: What came before: nothing, a system, user or assistant message; and which of them an insert or new role leads to.
STATES, LEADS_TO = 4, (2, 2, 3, 2)
#: Cost of the inserts that complete a conversation after each state.
TAIL_COSTS = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
TAILS = ("", "ua", "a", "")
#: The initials of messages inserted between the last message and the state that follows, by their number.
INSERTED = {2: ("", "u", "au"), 3: ("", "a", "ua")}
NO_WAY = 1 << 40
SPACES = r"\x20\x09-\x0D"
#: Messages looked at together, unless one piece has more.
BATCH_ROWS = 20_000


def moves(code: int, state: int) -> list[tuple[int, int, int]]:
    """(letter, cost, next state) of the ways past a message; code: 3 * initial (0 to 2, 3: none of ROLES) + fault."""
    initial, fault = divmod(code, 3)
    out = [(0, DELETE_COST, state)]
    if fault != UNUSABLE:
        extra = CUT_COST * (fault == CUT)
        if initial + 1 == LEADS_TO[state] or (initial == 0 and state == 0):
            out.append((2, extra, initial + 1))
        out.append((3, REROLE_COST + extra, LEADS_TO[state]))
    return out


class Steps:
    """Costs before a message from those after it, each case worked out once.

    Costs count from the least one for the same end, so there are few cases however long a
    conversation is. Cases are numbered; `letters`, `ahead` and `next` tell for each case, end and
    state the least letter of a cheapest way on, whether it passes the message, and the state it leads to.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], int] = {}
        self.numbers: dict[bytes, int] = {}
        self.befores = [np.where(np.eye(STATES, dtype=bool), 0, NO_WAY)]
        self.cases: list[tuple] = []  # (number of the costs before, least costs taken off, letters, ahead, next)

    def case(self, after: int, code: int) -> int:
        found = self.known.get((after, code))
        if found is None:
            found = self.known[after, code] = self.work_out(self.befores[after], code)
        return found

    def work_out(self, after: np.ndarray, code: int) -> int:
        ways = [[(letter, cost + after[:, to], 1, to) for letter, cost, to in moves(code, state)] for state in range(STATES)]
        past = np.array([np.min([cost for _, cost, _, _ in w], 0) for w in ways])
        best = past.copy()
        for state in (2, 3, 2, 0, 1):
            best[state] = np.minimum(best[state], INSERT_COST + best[LEADS_TO[state]])
        letters, ahead, following = (np.zeros((STATES, STATES), np.int64) for _ in range(3))
        for state in range(STATES):
            options = sorted(ways[state] + [(1, INSERT_COST + best[LEADS_TO[state]], 0, LEADS_TO[state])], key=lambda o: -o[0])
            for letter, cost, passes, to in options:  # the least letter comes last
                for part, value in ((letters, letter), (ahead, passes), (following, to)):
                    part[:, state] = np.where(cost == best[state], value, part[:, state])
        best = np.minimum(best.T, NO_WAY)
        least = best.min(1)
        before = np.where(best < NO_WAY, best - least[:, None], NO_WAY)
        number = self.numbers.setdefault(before.tobytes(), len(self.befores))
        if number == len(self.befores):
            self.befores.append(before)
        self.cases.append((number, np.where(least < NO_WAY, least, 0), letters, ahead, following))
        return len(self.cases) - 1


@cache
def steps() -> Steps:
    return Steps()


class Search:
    """The cheapest ways through pieces of conversations, which lie end to end in `codes`.

    Node 16 * message + 4 * end + state stands before the message, bound for the state `end` after the piece.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        table, cases = steps(), np.zeros(len(codes), np.int64)
        self.bounds, firsts = bounds, []
        values = codes.tolist()
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            after = 0
            for at in range(high - 1, low - 1, -1):
                cases[at] = case = table.case(after, values[at])
                after = table.cases[case][0]
            firsts.append(after)
        _, taken_off, letters, ahead, following = (np.array(x) for x in zip(*table.cases))
        totals = np.add.reduceat(taken_off[cases], bounds[:-1])
        #: costs[piece, end, state] of the whole piece.
        self.costs = np.minimum(totals[:, :, None] + np.array(table.befores)[firsts], NO_WAY)

        self.letters, self.stop = letters[cases].ravel(), 16 * len(codes)
        message, end = np.arange(len(codes))[:, None, None], np.arange(STATES)[None, :, None]
        jump = 16 * (message + ahead[cases]) + 4 * end + following[cases]
        last = np.zeros(len(codes), bool)
        last[bounds[1:] - 1] = True
        jump[last[:, None, None] & (ahead[cases] == 1)] = self.stop
        self.rank(np.append(jump.ravel(), self.stop))

    def rank(self, jump: np.ndarray) -> None:
        """Rank nodes by ever longer parts of their audits; `pointers[k]` leads 2**k letters on."""
        self.pointers, ranks = [jump], np.append(self.letters + 1, 0)
        while (jump != self.stop).any():
            _, ranks = np.unique(ranks * (ranks.max() + 1) + ranks[jump], return_inverse=True)
            jump = jump[jump]
            self.pointers.append(jump)
        #: ranks[piece, end, state] of whole audits.
        self.ranks = ranks[:-1].reshape(-1, STATES, STATES)[self.bounds[:-1]]

    def walk(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per message on the least path of each piece: the letter, the state before it, and the messages inserted there."""
        path = 16 * self.bounds[:-1] + 4 * ends + starts
        for pointer in self.pointers:
            path = np.concatenate([path, pointer[path]])
            path = path[path != self.stop]
        passing = path[self.letters[path] != 1]
        letters, states = (np.zeros(self.bounds[-1], np.int64) for _ in range(2))
        letters[passing // 16], states[passing // 16] = self.letters[passing], passing % 4
        return letters, states, np.bincount(path // 16, minlength=len(letters)) - 1


def best_end(costs: np.ndarray, ranks: np.ndarray) -> int:
    """The cheapest end, of equals the one with the least audit."""
    return int(np.lexsort((ranks, costs))[0])


def chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each piece of one conversation on its least cheapest path."""
    pieces = pieces.sort_values("piece")
    after, choices = TAIL_COSTS, []
    for costs, ranks in zip(pieces["costs"][::-1], pieces["ranks"][::-1]):
        costs, ranks = (np.asarray(x).reshape(STATES, STATES) for x in (costs, ranks))
        totals = np.minimum(costs + after[:, None], NO_WAY)
        ends = [best_end(totals[:, state], ranks[:, state]) for state in range(STATES)]
        choices.append(ends)
        after = totals[ends, range(STATES)]
    state, plan = 0, []
    for ends in reversed(choices):
        plan.append((state, ends[state]))
        state = ends[state]
    return pd.DataFrame({"conv": pieces["conv"], "part": pieces["piece"], "start": [s for s, _ in plan], "end": [e for _, e in plan]})


def measure(piece: pd.DataFrame) -> pd.DataFrame:
    """Costs and ranks of one piece between all states."""
    found = Search(piece.sort_values("place")["code"].to_numpy(), np.array([0, len(piece)]))
    return pd.DataFrame({"conv": piece["conv_id"][:1], "piece": piece["piece"][:1], "costs": [found.costs[0].ravel()], "ranks": [found.ranks[0].ravel()]})


def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of sorted messages; a piece without a plan is a whole conversation."""
    names = ["row", "place", "edit", "before", "new_role", "after"]

    def edits(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        column = lambda name, none=0: rows.column(name).fill_null(none).to_numpy()
        found = Search(column("code"), bounds)
        first, last = bounds[:-1], bounds[1:] - 1
        starts, ends, final = column("start")[first], column("end", -1)[first], column("final", True)[first]
        whole = ends < 0
        totals = found.costs[:, :, 0] + TAIL_COSTS
        ends = np.where(whole, np.lexsort((found.ranks[:, :, 0], totals), axis=1)[:, 0], ends)
        letters, states, inserts = found.walk(starts, ends)
        before = [INSERTED[s][n] if n else "" for s, n in zip(states.tolist(), inserts.tolist())]
        new = [ROLES[LEADS_TO[s] - 1] if letter == 3 else None for s, letter in zip(states.tolist(), letters.tolist())]
        after = np.full(len(letters), "", object)
        after[last[final]] = np.array(TAILS, object)[ends[final]]
        own = [rows.column(n).combine_chunks() for n in ("row", "place")]
        return pa.RecordBatch.from_arrays([*own, pa.array(np.array(list(LETTERS))[letters]), pa.array(before, pa.string()), pa.array(new, pa.string()), pa.array(after, pa.string())], names)

    def cuts(rows: pa.Table) -> np.ndarray:
        conv, piece = rows.column("conv_id"), rows.column("piece").to_numpy()
        ids, known = conv.fill_null(0).to_numpy(), conv.is_valid().to_numpy()
        return np.flatnonzero((np.diff(ids) != 0) | (np.diff(known) != 0) | (np.diff(piece) != 0)) + 1

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BATCH_ROWS:
            rows = pa.Table.from_batches(waiting)
            at = cuts(rows)
            if len(at):  # the last piece may go on in the next batch
                yield edits(rows.slice(0, at[-1]), np.concatenate([[0], at]))
                waiting = rows.slice(at[-1]).to_batches()
    if sum(map(len, waiting)):
        rows = pa.Table.from_batches(waiting)
        yield edits(rows, np.concatenate([[0], cuts(rows), [len(rows)]]))


def in_order(messages: DataFrame) -> DataFrame:
    """conv_id, row, place (its position in all conversations), piece, code and fault of each message."""
    role, text = F.col("role"), F.col("text")
    end = F.regexp_extract(text, rf"([^{SPACES}])[{SPACES}]*\z", 1)
    slim = messages.select("conv_id", "turn", "row", F.substring(role, 1, 1).alias("initial"), end.alias("end"),
                           F.xxhash64(role, text).alias("said"), F.xxhash64(text, F.lit(1), role).alias("said_too"))
    order = ["conv_id", "turn", "said", "said_too", "row"]
    ranged = slim.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("piece", F.spark_partition_id()), "ordered-messages")
    same = ranged.groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("s"), F.col("said_too").alias("t")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    match = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("s")) & (F.col("said_too") == F.col("t"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.col("initial")), F.lit(0)) - 1, F.lit(3))
    kind = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(FINE)
    return ranged.join(same, match, "left").withColumn("fault", fault).select("conv_id", "row", "place", "piece", (3 * F.when(F.col("initial") == "", 3).otherwise(initial) + kind).cast("long").alias("code"), "fault")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per message, deleted ones too, with the edits that repair its conversation.

    Columns: conv_id, turn, role, text, place (sorts the messages), fault (blank, duplicate,
    truncated or null; the first that holds), edit (a letter of LETTERS other than Insert), new_role
    (where edit is R), before and after (initials of the roles of empty messages inserted there).

    Messages are taken by turn, null first; of one turn, in an order that depends on their role and
    text only. A null role or text counts as one space, which is a role of no kind and a blank text. A
    null conv_id is a conversation too. A repeated row is a duplicate. Other columns are ignored; an
    empty table gives an empty result.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = stored(messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"), F.monotonically_increasing_id().alias("row")), "messages")
    ordered = stored(in_order(rows), "message-faults")

    # At most one conversation lies across each two neighbouring ranges.
    split = ordered.groupBy(F.col("conv_id").alias("conv")).agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high")
    parts = ordered.join(split, F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi").select("conv_id", "piece", "place", "code")
    measured = parts.groupBy("conv_id", "piece").applyInPandas(measure, "conv bigint, piece int, costs array<bigint>, ranks array<bigint>")
    plans = measured.groupBy("conv").applyInPandas(chain, "conv bigint, part int, start bigint, end bigint")
    lasts = split.select(F.col("conv").alias("c"), "high")
    plans = stored(plans.join(lasts, F.col("conv").eqNullSafe(F.col("c"))).select("conv", "part", "start", "end", (F.col("part") == F.col("high")).alias("final")), "piece-plans")

    planned = ordered.join(plans, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("piece") == F.col("part")), "left")
    sorted_codes = planned.select("conv_id", "piece", "row", "place", "code", "start", "end", "final").repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "place")
    edits = sorted_codes.mapInArrow(decide, "row bigint, place bigint, edit string, before string, new_role string, after string")
    faults = ordered.select("place", "fault")
    return rows.join(edits.join(faults, "place"), "row").select("conv_id", "turn", "role", "text", "place", "fault", "edit", "new_role", "before", "after")


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, place and part (which sort them), role, text."""
    own = F.when(F.col("edit") != "D", F.array(F.struct(F.coalesce("new_role", "role").alias("role"), "text"))).otherwise(F.array().cast("array<struct<role: string, text: string>>"))
    empty = lambda initials: F.transform(F.filter(F.split(initials, ""), lambda x: x != ""), lambda x: F.struct(F.when(x == "u", ROLES[1]).otherwise(ROLES[2]).alias("role"), F.lit("").alias("text")))
    return repaired.select("conv_id", "place", F.posexplode(F.concat(empty(F.col("before")), own, empty(F.col("after")))).alias("part", "message")).select("conv_id", "place", "part", "message.*")


REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the cost and audit of its repair, and a digest of the result.

    gaps counts the turn numbers missing between the first and the last; illegal the neighbouring
    messages whose roles can't follow each other. repaired_sha256 is that of `role:text` of the
    repaired messages, joined by newlines. A conversation is read message by message, never held whole.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, counts, now = [], None, None

        def finish() -> None:
            rows.append((now, *[counts[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], "".join(counts["audit"]), counts["sha"].hexdigest()))

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.string()] * 2
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in REPORT.split(", ")])

        for messages in batches:
            for r in messages.to_pylist():
                if counts is None or r["conv_id"] != now:
                    if counts is not None:
                        finish()
                    if len(rows) >= 10_000:
                        yield batch()
                    now = r["conv_id"]
                    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {"audit": [], "sha": hashlib.sha256(), "turn": None, "initial": None, "joined": ""}
                turn, initial = r["turn"], r["role"][:1]
                if turn is not None:
                    counts["gaps"] += 0 if counts["turn"] is None else max(0, turn - counts["turn"] - 1)
                    counts["turn"] = turn
                if r["fault"]:
                    counts[r["fault"]] += 1
                counts["illegal"] += counts["initial"] is not None and counts["initial"] + initial not in ("su", "ua", "au")
                counts["initial"] = initial
                inserted = len(r["before"]) + len(r["after"])
                counts["cost"] += INSERT_COST * inserted + {"D": DELETE_COST, "K": 0, "R": REROLE_COST}[r["edit"]] + CUT_COST * (r["fault"] == "truncated" and r["edit"] != "D")
                counts["audit"].append("I" * len(r["before"]) + r["edit"] + "I" * len(r["after"]))
                said = [(ROLES["sua".index(x)], "") for x in r["before"]] + [(r["new_role"] or r["role"], r["text"])] * (r["edit"] != "D") + [(ROLES["sua".index(x)], "") for x in r["after"]]
                for role, text in said:
                    counts["sha"].update(f"{counts['joined']}{role}:{text}".encode())
                    counts["joined"] = "\n"
        if counts is not None:
            finish()
            yield batch()

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(report, REPORT)
