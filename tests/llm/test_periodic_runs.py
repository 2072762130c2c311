"""Periodic runs against a scan of every lag, over made-up texts."""

import hashlib
import random

import numpy as np

from tillwatch.llm.periodic_runs import find_periodic_runs, lag_scan, run_summary
from tillwatch.llm.words import mix


def plain_runs(words):
    """Every run, found by comparing all words at every lag."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(6, 4 * lag):
                found.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_texts():
    rng = random.Random(3)
    for _ in range(400):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.choice([0, 5, 6, 12, 40, 90]))]
        if len(words) > 10 and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        yield words


def test_runs_equal_a_scan_of_every_lag(spark):
    texts = list(some_texts())
    rows = [(i, gap.join(w), "x") for i, (w, gap) in enumerate(zip(texts, [" ", "\n", " \t "] * 200))] + [(-1, None, "x"), (0, " ".join(texts[0]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    found = find_periodic_runs(docs)
    assert found.count() == len(rows) and find_periodic_runs(docs.limit(0)).count() == 0
    whole, short = ({r.doc_id: r for r in df.collect()} for df in (found, run_summary(found)))
    assert whole[-1].runs == [] and whole[-1].collapsed == "" and short[-1][2:6] == (None,) * 4
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in repeats)
        assert [tuple(r) for r in whole[i].runs] == runs and whole[i].collapsed == collapsed
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join("%d,%d,%d\n" % r for r in runs), collapsed)]
        assert short[i].n_runs == len(runs) and [short[i].runs_sha256, short[i].collapsed_sha256] == digests
        if runs:
            top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
            assert short[i][2:6] == (*top, 1000 * top[1] // top[2])


def test_a_very_long_text_of_two_words():
    words = mix(np.random.default_rng(0).integers(0, 2, 200_000).astype(np.uint64))
    words[50_000:90_000] = np.tile(words[50_000:58_000], 5)
    runs = lag_scan(words)
    start, length, period = max(runs, key=lambda r: r[1])
    assert period == 8_000 and start <= 50_000 and start + length >= 90_000
    assert (words[start : start + length - period] == words[start + period : start + length]).all()
