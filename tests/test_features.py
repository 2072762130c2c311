import datetime as dt

from tests.rows import employees_df, line, lines_df, stores_df
from tillwatch.operators import features

T = dt.datetime


def test_flags_follow_strict_comparisons_and_null_rules(spark):
    rows = [
        line(1, 7, T(2024, 1, 5, 20, 0), pay="Cash", price=10.0, qty=1, discount=3.01),   # share 0.301 > 0.3
        line(2, 7, T(2024, 1, 5, 19, 59), pay="Cash", price=10.0, qty=1, discount=3.0),   # exactly 0.3: no
        line(3, 7, T(2024, 1, 6, 1, 0), pay=" Cash", refund=1, receipt=0, price=101.0),   # after midnight: no
        line(4, 7, None, pay="cash", refund=1, receipt=None, price=100.0),                 # nulls: 0
        line(5, 7, T(2024, 1, 6, 23, 0), price=0.5, qty=1, discount=0.25),                 # gross floored at 1
    ]
    got = {r["transaction_id"]: r for r in features.transaction_flags(lines_df(spark, rows)).collect()}
    assert (got[1]["is_late_night"], got[1]["is_cash"], got[1]["high_discount_cash"]) == (1, 1, 1)
    assert got[2]["high_discount_cash"] == 0 and got[2]["is_late_night"] == 0
    assert (got[3]["is_late_night"], got[3]["is_cash"], got[3]["refund_no_receipt"], got[3]["high_risk_refund"]) == (0, 0, 1, 1)
    assert got[4]["year_month"] is None and got[4]["refund_no_receipt"] == 0 and got[4]["high_risk_refund"] == 0
    assert got[5]["discount_pct"] == 0.25


def test_totals_count_copies_once_and_skip_undated_lines(spark):
    rows = [
        line(1, 7, T(2024, 1, 5, 10), refund=1),
        line(1, 7, T(2024, 1, 5, 10), refund=1),     # re-sent copy of the line above
        line(2, 7, T(2024, 1, 9, 10), void=None),
        line(3, 7, None),
        line(4, None, T(2024, 1, 9, 10)),
        line(5, 7, T(2024, 2, 1, 10), discount=None),
    ]
    out = {r["year_month"]: r for r in features.employee_monthly_totals(lines_df(spark, rows)).collect()}
    assert set(out) == {"2024-01", "2024-02"}
    jan = out["2024-01"]
    assert (jan["transaction_count"], jan["refund_count"], jan["void_count"]) == (2, 1, 0)
    assert out["2024-02"]["total_discount"] == 0.0 and out["2024-02"]["sum_discount_pct"] == 0.0


def test_rolling_sums_use_observed_months_not_calendar_months(spark):
    rows = []
    tid = 0
    for month, n in [(1, 1), (2, 2), (5, 4), (6, 8)]:
        for _ in range(n):
            tid += 1
            rows.append(line(tid, 7, T(2024, month, 3, 10)))
    totals = features.employee_monthly_totals(lines_df(spark, rows))
    got = sorted((r["year_month"], r["rolling90_transaction_count"]) for r in features.rolling_sums(totals).collect())
    assert [v for _, v in got] == [1, 3, 7, 14]


def test_features_keep_only_employees_with_a_known_home_store(spark):
    rows = [line(1, 7, T(2024, 1, 5, 10)), line(2, 8, T(2024, 1, 5, 10)), line(3, 9, T(2024, 1, 5, 10)),
            line(4, 10, T(2024, 1, 5, 10))]
    emps = employees_df(spark, [(7, 1), (7, 1), (8, None), (9, 99)])   # 7 twice (copy), 8 floater, 9 unknown store
    out = features.employee_monthly_features(lines_df(spark, rows), emps, stores_df(spark, [1]))
    got = out.collect()
    assert [(r["employee_id"], r["store_id"], r["store_name"]) for r in got] == [(7, 1, "store 1")]
    assert got[0]["no_receipt_refund_rate"] == 0.0 and got[0]["high_risk_sku_refund_ratio"] == 0.0


def test_terminal_features_keep_lines_without_employee_and_group_null_store(spark):
    rows = [line(1, None, T(2024, 1, 5, 10), store=None, terminal=3, refund=1),
            line(2, 5, T(2024, 1, 6, 10), store=None, terminal=3)]
    got = features.terminal_monthly_features(lines_df(spark, rows)).collect()
    assert len(got) == 1 and got[0]["transaction_count"] == 2 and got[0]["refund_rate"] == 0.5
