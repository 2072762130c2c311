"""Laws that must hold on any input, checked on generated sale lines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import employees_df, line, lines_df, stores_df
from tillwatch.operators import features, peers

lines_strategy = st.lists(
    st.tuples(
        st.integers(1, 40),                      # basket
        st.integers(1, 3),                       # line number
        st.sampled_from([1, 2, 3, None]),        # employee
        st.one_of(st.none(), st.integers(0, 400)),  # hours after the first day, or undated
        st.sampled_from([0, 1, None]),           # refund flag
        st.sampled_from(["Cash", "cash", "Card", None]),
    ),
    min_size=1,
    max_size=60,
)


def _rows(raw):
    """Sale lines; a repeated basket and line number is a verbatim copy of its first line."""
    first = {}
    out = []
    for tid, ln, emp, hours, refund, pay in raw:
        ts = None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours * 7)
        row = first.setdefault((tid, ln), line(tid, emp, ts, line_number=ln, refund=refund, pay=pay))
        out.append(row)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=lines_strategy)
def test_monthly_counts_add_up_to_distinct_dated_lines(spark, raw):
    rows = _rows(raw)
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    expected = sum(1 for r in first.values() if r[4] is not None and r[5] is not None)
    totals = features.employee_monthly_totals(lines_df(spark, rows))
    got = totals.agg(F.sum("transaction_count")).first()[0] or 0
    assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=lines_strategy, parts=st.integers(1, 7))
def test_peer_results_do_not_depend_on_partitioning(spark, raw, parts):
    rows = [r for r in _rows(raw) if r[4] is not None and r[5] is not None]
    if not rows:
        return
    emps = employees_df(spark, [(1, 10), (2, 10), (3, 20)])
    stores = stores_df(spark, [10, 20])
    base = features.employee_monthly_features(lines_df(spark, rows), emps, stores)
    shuffled = features.employee_monthly_features(lines_df(spark, rows).repartition(parts), emps, stores)
    a = sorted(peers.processed_features(base).collect())
    b = sorted(peers.processed_features(shuffled).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert (x is None and y is None) or x == y or abs(x - y) < 1e-9
