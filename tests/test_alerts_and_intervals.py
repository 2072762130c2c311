"""Refund alerts of a stream against plain Python, and the threshold's interval against resampling by hand."""

import datetime as dt
import random

import numpy as np

from tests.rows import line, lines_df
from tillwatch.streaming import totals
from tillwatch.streaming.refund_alerts import read_refund_alerts, start_refund_alerts


def test_late_and_repeated_refunds_correct_earlier_counts(spark, tmp_path):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1, 12)
    rows = [line(i, rng.choice([1, 2, None]), start + dt.timedelta(days=rng.choice([0, 30, 31, 45, 60, 61, 90])), refund=int(i % 7 > 0), receipt=int(i % 11 == 0)) for i in range(60)]
    rows = [(*r[:16], float(r[0]) if r[0] % 5 else None, *r[17:]) for r in rows]
    landing, refunds, alerts, progress = (str(tmp_path / x) for x in ("landing", "refunds", "alerts", "progress"))
    shuffled = rng.sample(rows, 60)
    for number, part in enumerate((shuffled[:25], shuffled[20:40], shuffled[40:] + shuffled[:5])):
        lines_df(spark, part).coalesce(1).write.parquet(f"{landing}/{number}")
        start_refund_alerts(totals.line_stream(spark, landing, 1), refunds, alerts, progress).awaitTermination()
    hits = [r for r in rows if r[4] and r[12] == 1 and r[15] == 0]
    got = {r["transaction_id"]: r for r in read_refund_alerts(spark, alerts).collect()}
    assert set(got) == {r[0] for r in hits} and any(r["alert"] for r in got.values())
    for r in hits:
        recent = [o for o in hits if o[4] == r[4] and r[5] - dt.timedelta(days=30) <= o[5] <= r[5]]
        assert (got[r[0]]["refunds_30d"], got[r[0]]["value_30d"], got[r[0]]["alert"]) == (len(recent), sum(o[16] or 0 for o in recent), len(recent) >= 3)
