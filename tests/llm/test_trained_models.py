"""The span field and the toxicity network against plain statements of what they compute."""

import math
import random

import numpy as np
import pytest

from tillwatch.llm import toxicity
from tillwatch.llm.personal_data import KINDS, MOST_UNITS, RATE, UNIT, SpanField, features

# Invented numbers and addresses.
STRETCHES = [
    ("+1 (826) 555-4081 10.20.30.40", {("phone", 0, 17), ("ip", 18, 29)}),
    ("a.b@c-d.example 12 34-5", {("email", 0, 15)}),
    ("7 1.2.3.4.5", set()),
]


def spans_of(text):
    """Every span that the field may take, with its features."""
    cuts = [m.start() for m in UNIT.finditer(text)] + [len(text)]
    out = {}
    for i, a in enumerate(cuts):
        for b in cuts[i + 1 : i + MOST_UNITS + 1]:
            for kind in KINDS:
                if (found := features(kind, text[a:b], text[:a][-1:], text[b : b + 1])) is not None:
                    out[kind, a, b] = found
    return out


def ways_to_cut(spans, start=0):
    """Every set of spans of which none overlap."""
    yield ()
    for span in spans:
        if span[1] >= start:
            for rest in ways_to_cut(spans, span[2]):
                yield (span, *rest)


@pytest.fixture(params=range(3))
def field(request):
    rng, field = random.Random(request.param), SpanField()
    for text, _ in STRETCHES:
        for found in spans_of(text).values():
            for f in found:
                field.weights[f] = rng.gauss(0, 1)
    return field


@pytest.mark.parametrize("text, known", STRETCHES)
def test_the_field_takes_the_best_way_to_cut(field, text, known):
    spans = spans_of(text)
    score = lambda way: sum(field.score(spans[s]) for s in way)
    assert score(field.best(text)) == pytest.approx(max(map(score, ways_to_cut(spans))))


@pytest.mark.parametrize("text, known", STRETCHES)
def test_the_field_learns_from_the_chance_of_each_span(field, text, known):
    spans = spans_of(text)
    chance, total = dict.fromkeys(spans, 0.0), 0.0
    for way in ways_to_cut(spans):
        weight = math.exp(sum(field.score(spans[s]) for s in way))
        total += weight
        for s in way:
            chance[s] += weight
    expected = dict(field.weights)
    for s, found in spans.items():
        for f in found:
            expected[f] += RATE * ((s in known) - chance[s] / total) / len(found)
    field.learn(text, known)
    assert dict(field.weights) == pytest.approx(expected)


SMALL = toxicity.Settings(tables=2, rows=8, size=3, filters=2)
#: Words in each text: none, fewer than the widest filter takes, and more; short ones come last.
COUNTS = [4, 0, 1, 7, 2, 3, 0, 5, 1]


@pytest.fixture
def network():
    rng, network = np.random.default_rng(4), toxicity.Network(SMALL)
    network.weights = {k: rng.normal(0, 0.7, v.shape) for k, v in network.weights.items()}
    return network


@pytest.fixture
def words():
    rows = np.random.default_rng(5).integers(0, 8, (sum(COUNTS), 2)) + [0, 8]
    return rows, np.cumsum([0, *COUNTS])


def plain_scores(weights, rows, first):
    scores = []
    for a, b in zip(first, first[1:]):
        words, best = [weights["words"][r].sum(0) for r in rows[a:b]], []
        for width in SMALL.widths:
            for f in range(SMALL.filters):
                windows = [sum(words[at + i] @ weights[f"filter{width}"][i, :, f] for i in range(width)) for at in range(len(words) - width + 1)]
                best.append(max([0.0, *windows]))
        scores.append(1 / (1 + math.exp(-(np.dot(best, weights["out"]) + weights["bias"][0]))))
    return np.array(scores)


def test_scores_equal_a_plain_network(network, words):
    assert network.scores(*words) == pytest.approx(plain_scores(network.weights, *words), abs=1e-5)


def test_gradients_equal_small_differences_of_the_loss(network, words):
    labels = np.arange(len(COUNTS)) % 2

    def loss():
        p = plain_scores(network.weights, *words)
        return -np.log(np.where(labels == 1, p, 1 - p)).mean()

    network.learning = True
    found = network.gradients(*words, labels)
    for name, weights in network.weights.items():
        for at in np.ndindex(weights.shape):
            kept, ends = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = kept + step
                ends.append(loss())
            weights[at] = kept
            assert found[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-4), (name, at)
