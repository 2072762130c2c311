import pytest

from tillwatch.operators import scoring
from tillwatch.settings import DEFAULT

PROCESSED = (
    "employee_id long, year_month string, store_id long, refund_rate double, void_rate double, "
    "override_rate double, refund_rate_zscore double, void_rate_zscore double, override_rate_zscore double, "
    "refund_rate_percentile double, time_anomaly double"
)


def _processed(spark, rows):
    return spark.createDataFrame(rows, PROCESSED)


def _latest(spark, rows):
    return spark.createDataFrame(rows, "employee_id long, high_discount_cash_count long, refund_no_receipt_count long")


def test_components_cap_absolute_z_and_keep_null(spark):
    df = _processed(spark, [(1, "2024-01", 1, 0.1, 0.1, 0.1, 3.0, -1.5, 0.0, 0.5, 0.2),
                            (2, "2024-01", 1, 0.1, 0.1, 0.1, None, 9.0, -9.0, 0.5, 0.2)])
    got = {r["employee_id"]: r for r in scoring.anomaly_components(df).collect()}
    assert (got[1]["refund_anomaly"], got[1]["void_anomaly"], got[1]["override_anomaly"]) == (1.0, 0.5, 0.0)
    assert got[2]["refund_anomaly"] is None and got[2]["void_anomaly"] == 1.0


def test_fallback_score_band_reason_and_unscorable_rows(spark):
    rows = [
        (1, "2024-01", 1, 0.1, 0.2, 0.3, 3.0, 3.0, 3.0, 1.0, 1.0),   # 30+20+20+10+10 = 90 -> High, refund
        (2, "2024-01", 1, 0.1, 0.2, 0.3, 0.0, 0.0, 0.0, 0.2, 0.0),   # 10 -> Monitor, cluster
        (3, "2024-01", 1, 0.1, 0.2, 0.3, 0.0, 3.0, 3.0, 0.2, 0.0),   # 50; void and override tie -> void
        (4, "2024-01", 1, 0.1, 0.2, 0.3, None, 0.0, 0.0, 0.2, 0.0),  # unscorable
    ]
    risk = scoring.employee_risk(_processed(spark, rows), _latest(spark, [(1, 4, 2)]))
    got = {r["employee_id"]: r for r in risk.collect()}
    assert got[1]["risk_score"] == pytest.approx(90.0) and got[1]["risk_flag"] == "High"
    assert got[1]["reason_code"] == "refund" and got[1]["peer_percentile"] == 100.0
    assert (got[1]["high_discount_cash_count"], got[1]["refund_no_receipt_count"]) == (4, 2)
    assert got[2]["risk_score"] == pytest.approx(10.0) and got[2]["reason_code"] == "cluster"
    assert got[2]["risk_flag"] == "Monitor" and got[2]["high_discount_cash_count"] == 0
    assert got[3]["reason_code"] == "void" and got[3]["risk_score"] == pytest.approx(50.0)
    assert got[4]["risk_score"] == 0.0 and got[4]["risk_flag"] is None and got[4]["reason_code"] is None


def test_bands_have_closed_lower_cuts(spark):
    df = spark.createDataFrame([(70.0,), (84.999,), (85.0,), (69.999,)], "s double")
    from tillwatch.functions.columns import band

    got = [r[0] for r in df.select(band(df.s, [0.0, 70.0, 85.0], scoring.BANDS)).collect()]
    assert got == ["Moderate", "Moderate", "High", "Monitor"]


def test_terminal_scores_leave_high_scores_without_band(spark):
    rows = [(1, 1, "2024-01", 0.01, 0.0, 0.0), (2, 1, "2024-01", 0.03, 0.01, 0.0), (3, 1, "2024-01", 0.04, 0.0, 0.01),
            (4, 1, "2024-01", 0.0425, 0.0, 0.0)]
    tf = spark.createDataFrame(rows, "pos_terminal_id long, store_id long, year_month string, refund_rate double, void_rate double, override_rate double")
    got = {r["pos_terminal_id"]: r for r in scoring.terminal_risk(tf, DEFAULT).collect()}
    assert got[1]["risk_score"] == pytest.approx(20.0) and got[1]["risk_flag"] == "Monitor"
    assert got[2]["risk_score"] == pytest.approx(80.0) and got[2]["risk_flag"] == "Moderate"
    assert got[3]["risk_flag"] is None
    assert got[4]["risk_flag"] == "High" and got[4]["high_risk_employee_ratio"] == 0.0


def test_latest_row_and_store_band_counts(spark):
    risk = spark.createDataFrame(
        [(1, "2024-01", 1, 90.0, "High", "void"), (1, "2024-02", 1, 20.0, "Monitor", "cluster"),
         (2, "2024-01", 1, 88.0, "High", "refund"), (3, "2024-01", 1, 86.0, "High", "void"),
         (4, "2024-01", 1, 72.0, "Moderate", "refund")],
        "employee_id long, year_month string, store_id long, risk_score double, risk_flag string, reason_code string")
    latest = {r["employee_id"]: r["year_month"] for r in scoring.latest_employee_risk(risk).collect()}
    assert latest[1] == "2024-02"
    counts = {r["year_month"]: r for r in scoring.store_risk_band_counts(risk).collect()}
    jan = counts["2024-01"]
    assert (jan["employee_months"], jan["monitor_count"], jan["moderate_count"], jan["high_count"]) == (4, 0, 1, 3)
    assert jan["top_reason"] == "void" and counts["2024-02"]["top_reason"] is None


def test_high_risk_share_per_terminal_feeds_the_terminal_score(spark):
    staffed = spark.createDataFrame(
        [(5, None, "2024-01", 1), (5, None, "2024-01", 1), (5, None, "2024-01", 2), (6, 1, "2024-01", 2)],
        "pos_terminal_id long, store_id long, year_month string, employee_id long")
    risk = spark.createDataFrame(
        [(1, "2024-01", "High"), (2, "2024-01", "Monitor")], "employee_id long, year_month string, risk_flag string")
    share = {r["pos_terminal_id"]: r for r in scoring.terminal_high_risk_employee_ratio(staffed, risk).collect()}
    assert (share[5]["employees"], share[5]["high_risk_employees"], share[5]["high_risk_employee_ratio"]) == (2, 1, 0.5)
    assert share[6]["high_risk_employee_ratio"] == 0.0
    tf = spark.createDataFrame(
        [(5, None, "2024-01", 0.0, 0.0, 0.0), (6, 1, "2024-01", 0.0, 0.0, 0.0)],
        "pos_terminal_id long, store_id long, year_month string, refund_rate double, void_rate double, override_rate double")
    from dataclasses import replace

    scaled = replace(DEFAULT, terminal_scale=1.0)
    shares = scoring.terminal_high_risk_employee_ratio(staffed, risk)
    got = {r["pos_terminal_id"]: r for r in scoring.terminal_risk(tf, scaled, shares).collect()}
    assert got[5]["risk_score"] == pytest.approx(20.0) and got[5]["high_risk_employee_ratio"] == 0.5
    assert got[6]["risk_score"] == 0.0 and got[6]["risk_flag"] == "Monitor"
