"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field beside them.

The patterns miss what stands next to other numbers, since a match takes in its neighbour and then
fails its test. The field looks at whole spans: their length in digits, shape and checks are its
features, and dynamic programming over spans of bounded length chooses all borders and kinds of a
stretch of text together. It learns from stretches whose spans the patterns know.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is tried from its start only: if that fails, so does the rest of the run.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A stretch: neighbouring words with a digit or an at sign.
WORD = re.compile(r"[^\s]+")
UNIT = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
#: The longest entity, in units; the longest stretch that is learned from, in letters.
MOST_UNITS, MOST_LETTERS = 24, 200
#: At most so many stretches of each kind are learned from, so that a rare kind is learned beside a very common one.
SAMPLE, ROUNDS, RATE = 600, 6, 0.5

Span = tuple[str, int, int]


def is_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes(kind: str, text: str) -> bool:
    """The test that a match of the kind's pattern must pass."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = re.sub("[^0-9]", "", text)
    return 14 <= len(digits) <= 19 and is_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[Span]:
    """Matches of the local part, an at sign and a domain, leftmost first, found from the at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """What the patterns find, without matches that fail their test, by start and kind."""
    found = list(emails(text)) + [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in p.finditer(text) if passes(k, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    start = end = None
    for word in WORD.finditer(text):
        if re.search("[0-9@]", word[0]):
            if end is not None and word.start() == end + 1:
                end = word.end()
                continue
            if end is not None:
                yield start, end
            start, end = word.span()
    if end is not None:
        yield start, end


def features(kind: str, text: str, before: str, after: str) -> list[str] | None:
    """What the field knows of a span taken for `kind`; None if it can't be one."""
    pattern = DOMAIN if kind == "email" else PATTERNS[kind]
    local, _, rest = text.partition("@") if kind == "email" else ("", "", text)
    if not pattern.fullmatch(rest) or (kind == "email" and not re.fullmatch(LOCAL.pattern + "+", local)):
        return None
    shape = re.sub(r"[0-9]+", lambda m: str(len(m[0])), text) if kind != "email" else ""
    return [kind, f"{kind} passes {passes(kind, text)}", f"{kind} shape {shape}", f"{kind} groups {len(re.findall('[0-9]+', text)) if kind != 'email' else 1}",
            f"{kind} joined {before.isalnum()} {after.isalnum()}"]


class SpanField:
    """Weights of span features; units outside all spans score 0."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)

    def candidates(self, text: str) -> tuple[list[int], list[list[tuple[int, str, list[str]]]]]:
        """Where units begin, and for each end the (start, kind, features) of spans that end there."""
        cuts = [m.start() for m in UNIT.finditer(text)] + [len(text)]
        ending: list[list] = [[] for _ in cuts]
        for i, start in enumerate(cuts[:-1]):
            kinds = [k for k in KINDS if k == "email" and LOCAL.match(text, start) or k == "phone" and text[start] == "+" or k in ("ip", "card") and "0" <= text[start] <= "9"]
            for j in range(i + 1, min(len(cuts), i + MOST_UNITS + 1)):
                end = cuts[j]
                for kind in kinds:
                    if (found := features(kind, text[start:end], text[start - 1 : start], text[end : end + 1])) is not None:
                        ending[j].append((i, kind, found))
        return cuts, ending

    def score(self, found: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in found)

    def best(self, text: str) -> list[Span]:
        """The spans of the best way to cut the text."""
        cuts, ending = self.candidates(text)
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        for j in range(1, len(cuts)):
            ways = [(best[j - 1][0], None)] + [(best[i][0] + self.score(f), (i, kind)) for i, kind, f in ending[j]]
            best.append(max(ways, key=lambda w: w[0]))
        out, j = [], len(cuts) - 1
        while j > 0:
            i, kind = best[j][1] or (j - 1, None)
            if kind:
                out.append((kind, cuts[i], cuts[j]))
            j = i
        return out[::-1]

    def learn(self, text: str, spans: set[Span]) -> None:
        """One step up the gradient of the log-likelihood of the given spans."""
        cuts, ending = self.candidates(text)
        n = len(cuts)
        starting: list[list] = [[] for _ in cuts]
        for j, some in enumerate(ending):
            for i, kind, found in some:
                starting[i].append((j, kind, found, self.score(found)))
        back = [0.0] * n  # log of the summed weight of all ways to cut the rest
        for i in range(n - 2, -1, -1):
            ways = [back[i + 1], *(score + back[j] for j, _, _, score in starting[i])]
            top = max(ways)
            back[i] = top + math.log(sum(math.exp(w - top) for w in ways))
        ahead = [1.0] + [0.0] * (n - 1)  # probability that a cut is used
        for i in range(n - 1):
            ahead[i + 1] += ahead[i] * math.exp(back[i + 1] - back[i])
            for j, kind, found, score in starting[i]:
                share = ahead[i] * math.exp(score + back[j] - back[i])
                ahead[j] += share
                step = RATE * (((kind, cuts[i], cuts[j]) in spans) - share)
                for f in found:
                    self.weights[f] += step / len(found)


def with_numbers(docs: DataFrame) -> DataFrame:
    return docs.select("text").where(F.col("text").rlike("[0-9@]"))


def train(docs: DataFrame) -> SpanField:
    """A field that learned from at most SAMPLE distinct stretches for each kind that the patterns find, the same ones each time."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {text[a:b] for text in batch.column("text").to_pylist() for a, b in stretches(text) if b - a <= MOST_LETTERS}
            found = sorted({(kind, part) for part in parts for kind, _, _ in base_spans(part)})
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["kind", "stretch"])

    found = with_numbers(docs).mapInArrow(some, "kind string, stretch string").distinct().withColumn("draw", F.xxhash64("stretch"))
    place = F.row_number().over(Window.partitionBy("kind").orderBy("draw", "stretch"))
    drawn = found.withColumn("place", place).where(F.col("place") <= SAMPLE)
    field = SpanField()
    sample = [text for _, text in sorted({(r.draw, r.stretch) for r in drawn.collect()})]  # kinds mixed
    for _ in range(ROUNDS):
        for text in sample:
            field.learn(text, set(base_spans(text)))
    return field


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that with the field's further spans that pass their kind's test and overlap none."""
    base = base_spans(text)
    added = []
    for start, end in stretches(text):
        known = [s for s in base if s[1] < end and s[2] > start]
        added += [(k, start + a, start + b) for k, a, b in field.best(text[start:end])
                  if passes(k, text[start + a : start + b]) and not any(s[1] < start + b and s[2] > start + a for s in known)]
    return base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone and base_sha256 of what the patterns find, and all spans.

    A span is kind:start:end in code points. Null and empty texts have none. Repeated rows are
    searched each; other columns are ignored. An empty table gives an empty result.
    """
    counts = [f"n_{k}" for k in KINDS]
    joined = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in counts)}, base_sha256: string, spans: string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        hopeful = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
        for text, hope in zip(texts, hopeful.to_pylist()):
            base, spans = find_spans(text.as_py(), field) if hope else ([], [])
            rows.append([*(sum(s[0] == k for s in base) for k in KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)])
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = zip(*rows) if rows else [[]] * 6
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*counts, "base_sha256", "spans"])

    return docs.select("doc_id", search.asNondeterministic()(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, train(docs))
