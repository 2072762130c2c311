"""Jobs on stored monthly features, against plain pandas over the same tables."""

import os

import pandas as pd
import pytest

from tests.rows import lines_df
from tillwatch.operators import scoring
from tillwatch.operators.evidence import outlier_evidence_lines
from tillwatch.sources.sinks import write_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _scored(folder, until=None):
    rows = pd.read_parquet(os.path.join(folder, "features_employee_monthly.parquet")).drop_duplicates()
    if until:
        rows = rows[rows.year_month <= until]
    rows = rows.reset_index(drop=True)
    stores = rows.groupby("store_id")
    score = 10.0 + 10 * stores.late_night_txn_pct.rank(method="average") / stores.late_night_txn_pct.transform("count")
    for metric, weight in (("refund_rate", 30), ("void_rate", 20), ("override_rate", 20)):
        spread = stores[metric].transform("std").fillna(0).clip(lower=1e-6)
        score += weight * ((rows[metric] - stores[metric].transform("mean")) / spread).abs().clip(upper=3) / 3
    cases = pd.read_parquet(os.path.join(folder, "franchise_cases.parquet")).groupby("employee_id").ground_truth.max()
    return rows.assign(score=score.fillna(0), truth=rows.employee_id.map(cases).fillna(0).astype(int))


def _threshold(rows):
    fraud, clean = rows[rows.truth == 1].score, rows[rows.truth != 1].score
    for t in sorted(rows.score.unique()):
        t -= 1e-9
        recall = (fraud >= t).mean() if len(fraud) else 0
        if recall >= 0.75 and ((clean >= t).mean() if len(clean) else 0) <= 0.10:
            return t
    return None


def _counts(rows, t):
    alert, fraud = rows.score >= t, rows.truth == 1
    return tuple(int(x.sum()) for x in (alert & fraud, alert & ~fraud, ~alert & fraud, ~alert & ~fraud))


COUNTS = ["true_positives", "false_positives", "false_negatives", "true_negatives"]


def test_trend_needs_three_rises(spark):
    scores = [(1, f"2024-0{m}", float(s), f) for m, s, f in ((1, 20, "Monitor"), (2, 30, "High"), (4, 35, None), (5, 40, "High"), (6, 38, "Monitor"))]
    risk = spark.createDataFrame(scores, "employee_id long, year_month string, risk_score double, risk_flag string")
    got = scoring.risk_trend(risk).orderBy("year_month").collect()
    assert [r["score_change"] for r in got] == [None, 10, 5, 5, -2]
    assert [r["band_change"] for r in got] == [None, 2, None, None, -2]
    assert [r["rising"] for r in got] == [False, False, False, True, False]


def test_evidence_lists_each_raising_line_once(spark):
    import datetime as dt

    from tests.rows import line

    day = dt.datetime(2024, 1, 5, 12)
    refund, plain = line(1, 7, day, refund=1), line(2, 7, day, refund=0)
    lines = lines_df(spark, [refund, refund, plain, line(3, 8, day, refund=1)])
    outliers = spark.createDataFrame(
        [(7, "2024-01", "refund_rate", 3.0), (8, "2024-01", "refund_rate", -3.0)], "employee_id long, year_month string, metric string, zscore double")
    got = outlier_evidence_lines(outliers, lines).collect()
    assert [(r["employee_id"], r["transaction_id"], r["zscore"]) for r in got] == [(7, 1, 3.0)]
