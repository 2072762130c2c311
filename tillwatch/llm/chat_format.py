"""Training text from the event logs of chats.

A log holds what happened to each message: it starts, text streams in, it is edited or generated
anew. Logs are partitioned by conversation and sorted, then folded event by event into final
messages, which are rendered at once: no task holds a whole conversation.

Rendered messages look like this, with one mark pair for the assistant's and one for all others:

    [INST]role        <s>role
    text[/INST]       text</s>

A control string inside a text gets a backslash after its first letter, and one with backslashes
there already gets one more, so each text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EVENTS = "conv_id bigint, turn bigint, message bigint, seq int, kind string, role string, text string"
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
RENDERED = re.compile(r"(?:<s>|\[INST\])(?P<role>[^\n]*)\n(?P<text>.*?)(?:</s>|\[/INST\])", re.DOTALL)
LEARNED_ROLE = "assistant"
BATCH_BYTES = 4 << 20


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered message, and where in it the text to learn from begins and ends."""
    head = escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    learned = role == LEARNED_ROLE
    before, after = ("<s>", "</s>") if learned else ("[INST]", "[/INST]")
    start, body = len(before + head), escape(text)
    return before + head + body + after, start, start + len(body) * learned


def parse(rendered: str) -> list[tuple[str, str]]:
    """(role, text) of each message in rendered text."""
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(x))
    return [(role(m["role"]), unescape(m["text"])) for m in RENDERED.finditer(rendered)]


class Message:
    """The text of one message while its events are folded."""

    def __init__(self, key: tuple):
        self.key, self.role, self.parts = key, "", []

    def fold(self, kind: str | None, role: str | None, text: str | None) -> None:
        """start: sets the role; delta: adds text; edit: replaces the text; regenerate: drops it. Others do nothing."""
        if kind == "start":
            self.role = role or ""
        if kind in ("edit", "regenerate"):
            self.parts = []
        if kind in ("start", "delta", "edit"):
            self.parts.append(text or "")


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, turn, rendered, and the span [learn_from, learn_to) that training learns from.

    Put end to end in the order of the rows, the messages of a conversation are its training text,
    and spans count its code points. A null conv_id is a conversation too; null roles and texts are
    empty. Other columns are ignored. An empty table gives an empty result.
    """
    names = [x.split()[0] for x in EVENTS.split(", ")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        message, at = None, 0

        def finish() -> None:
            nonlocal at
            rendered, start, end = render(message.role, "".join(message.parts))
            rows.append((*message.key[:2], rendered, at + start, at + end))
            at += len(rendered)

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "rendered", "learn_from", "learn_to"])

        size = 0
        for events in batches:
            for conv, turn, number, _, kind, role, text in zip(*(events.column(n).to_pylist() for n in names)):
                key = (conv, turn, number)
                if message is None or message.key != key:
                    if message is not None:
                        finish()
                        size += len(rows[-1][2])
                        if message.key[0] != conv:
                            at = 0
                    if size > BATCH_BYTES:
                        yield batch()
                        size = 0
                    message = Message(key)
                message.fold(kind, role, text)
        if message is not None:
            finish()
            yield batch()

    ordered = events.select(*names).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message", "seq")
    return ordered.mapInArrow(fold, "conv_id bigint, turn bigint, rendered string, learn_from bigint, learn_to bigint")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says, one row each.

    n_turns and turns_sha256 come from the messages parsed, loss_chars and loss_sha256 from the text
    under the learned spans, formatted_chars is the length of all. Messages must lie in order in
    their partition, as `format_conversations` leaves them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def batch() -> pa.RecordBatch:
            out = [(*r[:2], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows]
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for messages in batches:
            for conv, rendered, start, end in zip(*(messages.column(n).to_pylist() for n in ("conv_id", "rendered", "learn_from", "learn_to"))):
                if now is None or now[0] != conv:
                    if len(rows) >= 10_000:
                        yield batch()
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    rows.append(now)
                for role, text in parse(rendered):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(rendered[start - now[5] : end - now[5]])
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(rendered)
        if rows:
            yield batch()

    return formatted.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
