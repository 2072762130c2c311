"""Laws of the queries whose exact output depends on the clustering, on the odd tables."""

import os

import pytest

from tillwatch.plans import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_clusters_are_a_fixed_point_of_their_means(spark, odd):
    std = jobs.standardized_behavior_features(spark, odd)
    clusters = jobs.behavior_clusters(spark, odd)
    rows = std.join(clusters, ["employee_id", "year_month"]).collect()
    cols = [c for c in std.columns if c.startswith("std_")]
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append([r[c] for c in cols])
    assert sorted(members) == list(range(len(members))) and len(members) == 5
    means = {k: [sum(p[j] for p in v) / len(v) for j in range(len(cols))] for k, v in members.items()}
    for r in rows:
        d = {k: sum((r[c] - m[j]) ** 2 for j, c in enumerate(cols)) for k, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6


def test_cluster_risk_spans_the_unit_range(spark, odd):
    risk = jobs.behavior_cluster_risk(spark, odd).collect()
    values = [r["cluster_risk"] for r in risk]
    assert min(values) == 0.0 and max(values) == 1.0
    assert sum(r["members"] for r in risk) == jobs.build_employee_features(spark, odd).count()


def test_clustered_scores_stay_within_ten_points_of_the_fallback(spark, odd):
    with_clusters = {(r["employee_id"], r["year_month"]): r for r in jobs.employee_risk_scores(spark, odd).collect()}
    fallback = {(r["employee_id"], r["year_month"]): r for r in jobs.employee_risk_cluster_fallback(spark, odd).collect()}
    assert with_clusters.keys() == fallback.keys()
    for key, r in with_clusters.items():
        f = fallback[key]
        if f["risk_flag"] is None:
            assert r["risk_score"] == 0.0 and r["risk_flag"] is None
            continue
        assert -1e-9 <= r["risk_score"] - (f["risk_score"] - 10.0) <= 20.0 + 1e-9
        expected = "High" if r["risk_score"] >= 85 else "Moderate" if r["risk_score"] >= 70 else "Monitor"
        assert r["risk_flag"] == expected
        assert (r["peer_percentile"], r["high_discount_cash_count"]) == (f["peer_percentile"], f["high_discount_cash_count"])


def test_tradeoff_curve_is_monotone_and_contains_the_best_threshold(spark, odd):
    curve = sorted(jobs.detection_tradeoff_curve(spark, odd).collect(), key=lambda r: r["threshold"])
    for a, b in zip(curve, curve[1:]):
        assert b["true_positives"] <= a["true_positives"] and b["false_positives"] <= a["false_positives"]
    best = jobs.best_alert_threshold(spark, odd).collect()
    feasible = [r for r in curve if r["recall"] >= 0.75 and r["false_positive_rate"] <= 0.10]
    assert [r["threshold"] for r in best] == [r["threshold"] for r in feasible[:1]]
