"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``pos_transactions``, ``employee_master``, ``store_master`` and the
optional ``anomaly_employees``, as parquet) and returns a DataFrame.

The jobs compose the operators in ``tillwatch.operators``. Where a job reads
an intermediate table more than once, that table is materialised once in the
session's shared checkpoint folder instead of being recomputed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import clustering, evaluation, evidence, features, patterns, peers, scoring, store_reports, suspicious_lines
from tillwatch.plans.workspace import fresh_path, materialize, stored
from tillwatch.settings import DEFAULT, HUNDRED_SCALE, MONTHLY_MEASURES, RiskSettings
from tillwatch.sources import diagnostics, sinks
from tillwatch.sources.readers import load_inputs, read_input, read_optional_input, table_path

KEYS = ["employee_id", "year_month"]


# ---- features -------------------------------------------------------------------------------


def transaction_flags(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Month and fraud-pattern flags of every stored sale line."""
    return features.transaction_flags(read_input(spark, data_dir, "pos_transactions"), settings)


def employee_monthly_totals(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Twelve additive measures per employee and month."""
    return features.employee_monthly_totals(read_input(spark, data_dir, "pos_transactions"), settings)


def employee_monthly_rates(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The eleven rates and averages of each employee-month."""
    totals = employee_monthly_totals(spark, data_dir, settings)
    return features.monthly_rates(totals).select(*KEYS, *features.RATE_COLUMNS)


def employee_rolling_sums(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Sums of each measure over the current and two previous observed months."""
    totals = employee_monthly_totals(spark, data_dir, settings)
    return features.rolling_sums(totals, settings).select(*KEYS, *[f"rolling90_{m}" for m in MONTHLY_MEASURES])


def build_employee_features(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The employee-month feature table, computed (not written)."""
    inp = load_inputs(spark, data_dir)
    return features.employee_monthly_features(inp.transactions, inp.employees, inp.stores, settings)


def employee_monthly_features(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Build the employee-month feature table, replace the one at ``out_path``, read it back."""
    table = build_employee_features(spark, data_dir, settings)
    path = out_path or fresh_path(spark, "features_employee_monthly")
    return sinks.replace_table(table, path)


def _features(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    return stored(build_employee_features(spark, data_dir, settings))


def terminal_monthly_features(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Line counts, flag sums and rates per till, store and month."""
    return features.terminal_monthly_features(read_input(spark, data_dir, "pos_transactions"))


# ---- peers and outliers ---------------------------------------------------------------------


def store_peer_stats(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store and metric: rows, mean and sample standard deviation."""
    return peers.store_peer_stats(build_employee_features(spark, data_dir, settings), settings)


def peer_zscores(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee-month's metrics standardised against its store."""
    feats = _features(spark, data_dir, settings)
    metrics = peers.present_metrics(feats, settings)
    z = peers.with_peer_zscores(feats.select(*KEYS, "store_id", *metrics), settings)
    return z.select(*KEYS, "store_id", *[f"{m}_zscore" for m in metrics])


def peer_percentile_ranks(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee-month's metrics ranked within its store, in (0, 1]."""
    feats = _features(spark, data_dir, settings)
    metrics = peers.present_metrics(feats, settings)
    pct = peers.store_percentiles(feats, metrics)
    return feats.select(*KEYS, "store_id").join(pct, KEYS, "left").select(*KEYS, "store_id", *[f"{m}_percentile" for m in metrics])


def time_anomaly_scores(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Late-night share ranked within the store."""
    feats = _features(spark, data_dir, settings)
    pct = peers.store_percentiles(feats, [peers.TIME_METRIC])
    return feats.select(*KEYS, "store_id").join(pct, KEYS, "left").select(
        *KEYS, "store_id", F.col(f"{peers.TIME_METRIC}_percentile").alias("time_anomaly")
    )


def global_iqr_fences(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Exact global quartiles and 1.5 IQR fences per metric."""
    return peers.global_iqr_fences(_features(spark, data_dir, settings), settings)


def approx_iqr_fences(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Sketch-based quartiles and fences per metric, for very large tables."""
    return peers.approx_iqr_fences(build_employee_features(spark, data_dir, settings), settings)


def _processed(spark: SparkSession, data_dir: str, settings: RiskSettings) -> tuple[DataFrame, DataFrame]:
    feats = _features(spark, data_dir, settings)
    return feats, stored(peers.processed_features(feats, None, settings))


def processed_employee_features(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Peer statistics, percentiles, outlier flags and time anomaly of every employee-month."""
    return _processed(spark, data_dir, settings)[1]


def zscore_outlier_flags(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-months whose rate lies more than 2.5 store standard deviations from the store mean."""
    return peers.zscore_outliers(_processed(spark, data_dir, settings)[1], settings)


def iqr_outlier_flags(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-months whose rate lies outside the global 1.5 IQR fences."""
    return peers.iqr_outliers(_processed(spark, data_dir, settings)[1], settings)


def percentile_outlier_flags(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-months in the top five percent of their store on a rate."""
    return peers.percentile_outliers(_processed(spark, data_dir, settings)[1], settings)


def store_outlier_counts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store and metric: employee-months flagged by each outlier method and by any."""
    return peers.store_outlier_counts(_processed(spark, data_dir, settings)[1], settings)


# ---- repeat patterns ------------------------------------------------------------------------


def high_discount_cash_counts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per employee, all-time cash lines discounted above 30 percent of the final price."""
    return patterns.high_discount_cash_counts(read_input(spark, data_dir, "pos_transactions"), settings)


def refund_no_receipt_counts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per employee, all-time refund lines given without a receipt."""
    return patterns.refund_no_receipt_counts(read_input(spark, data_dir, "pos_transactions"))


def latest_pattern_counts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per employee, both pattern counts from the latest month that has them."""
    return patterns.latest_pattern_counts(build_employee_features(spark, data_dir, settings))


def store_pattern_totals(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per home store, sums of the employees' latest pattern counts."""
    latest = latest_pattern_counts(spark, data_dir, settings)
    return patterns.store_pattern_totals(latest, read_input(spark, data_dir, "employee_master"))


def repeat_pattern_report(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Per-store pattern report, written as one JSON object per store, then read back."""
    report = patterns.repeat_pattern_report(store_pattern_totals(spark, data_dir, settings), settings)
    path = out_path or fresh_path(spark, "repeat_patterns")
    return sinks.replace_table(report, path, "json")


# ---- clusters -------------------------------------------------------------------------------


def _standardized(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    feats = _features(spark, data_dir, settings)
    return materialize(clustering.standardized_features(feats, settings=settings))


def standardized_behavior_features(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The five clustering features centred and scaled by the population std."""
    std = _standardized(spark, data_dir, settings)
    return std.select(*KEYS, *[c for c in std.columns if c.startswith("std_")])


def _clustered(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    return materialize(clustering.behavior_clusters(_standardized(spark, data_dir, settings), settings))


def behavior_clusters(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Behaviour cluster of every employee-month (k-means, a fixed point of its means)."""
    return _clustered(spark, data_dir, settings).select(*KEYS, "cluster")


def behavior_cluster_risk(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per cluster: members, centroid in original units, raw and 0..1 risk."""
    return clustering.cluster_risk_table(_clustered(spark, data_dir, settings))


# ---- scores ---------------------------------------------------------------------------------


def anomaly_components(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Refund, void and override anomalies from capped |z|, and the time anomaly."""
    comps = scoring.anomaly_components(_processed(spark, data_dir, settings)[1], settings)
    return comps.select(*KEYS, "refund_anomaly", "void_anomaly", "override_anomaly", "time_anomaly")


def _fallback_risk(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    feats, processed = _processed(spark, data_dir, settings)
    latest = patterns.latest_pattern_counts(feats)
    return scoring.employee_risk(processed, latest, None, settings)


def employee_risk_cluster_fallback(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-month scores with the cluster component fixed at 0.5."""
    return _fallback_risk(spark, data_dir, settings)


def score_with_clusters(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-month scores using each row's behaviour-cluster risk."""
    feats, processed = _processed(spark, data_dir, settings)
    std = materialize(clustering.standardized_features(feats, settings=settings))
    clustered = materialize(clustering.behavior_clusters(std, settings))
    risk_per_cluster = clustering.cluster_risk_table(clustered).select("cluster", "cluster_risk")
    row_risk = clustered.select(*KEYS, "cluster").join(F.broadcast(risk_per_cluster), "cluster")
    latest = patterns.latest_pattern_counts(feats)
    return scoring.employee_risk(processed, latest, row_risk, settings)


def employee_risk_scores(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Employee-month scores with behaviour clusters; written, then read back."""
    risk = score_with_clusters(spark, data_dir, settings)
    path = out_path or fresh_path(spark, "employee_risk")
    return sinks.replace_table(risk, path)


def latest_employee_risk(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """One current risk row per employee: its latest scored month."""
    return scoring.latest_employee_risk(_fallback_risk(spark, data_dir, settings))


def store_risk_band_counts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Per store and month: rows per band and the most common High reason."""
    return scoring.store_risk_band_counts(_fallback_risk(spark, data_dir, settings))


def terminal_risk_scores(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Terminal-month scores and bands; written, then read back."""
    term = features.terminal_monthly_features(read_input(spark, data_dir, "pos_transactions"))
    risk = scoring.terminal_risk(term, settings)
    path = out_path or fresh_path(spark, "pos_risk")
    return sinks.replace_table(risk, path)


def terminal_high_risk_employee_ratio(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT
) -> DataFrame:
    """Per terminal and month: share of its distinct employees whose month scores High."""
    staffed = features.terminal_staff(read_input(spark, data_dir, "pos_transactions"))
    risk = score_with_clusters(spark, data_dir, settings)
    return scoring.terminal_high_risk_employee_ratio(staffed, risk)


def terminal_risk_with_employee_share(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Terminal-month scores from 0 to 100 that count the share of high-risk staff; written, then read back."""
    lines = read_input(spark, data_dir, "pos_transactions")
    share = scoring.terminal_high_risk_employee_ratio(
        features.terminal_staff(lines), _fallback_risk(spark, data_dir, settings), any_month=True
    )
    risk = scoring.terminal_risk(features.terminal_monthly_features(lines), replace(settings, **HUNDRED_SCALE), share)
    path = out_path or fresh_path(spark, "pos_risk_with_share")
    return sinks.replace_table(risk, path)


def employee_risk_trend(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee's change of score and band from month to month, and who rises three times running."""
    return scoring.risk_trend(_fallback_risk(spark, data_dir, settings))


def outlier_evidence_lines(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The sale lines behind every behaviour rate far above its store's."""
    lines = read_input(spark, data_dir, "pos_transactions")
    return evidence.outlier_evidence_lines(zscore_outlier_flags(spark, data_dir, settings), lines, settings)


def lines_outside_employment(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Sale lines under a login whose employee was not employed that day or is unknown."""
    return suspicious_lines.lines_outside_employment(
        read_input(spark, data_dir, "pos_transactions"), read_input(spark, data_dir, "employee_master")
    )


def refunds_without_sale(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Refunds of articles that the store had never sold before."""
    return suspicious_lines.refunds_without_sale(read_input(spark, data_dir, "pos_transactions"))


def till_correction_bursts(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Bursts of refunds and voids at one till within minutes."""
    return suspicious_lines.till_correction_bursts(read_input(spark, data_dir, "pos_transactions"))


def store_loss_report(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Sales, refunds, voids and discounts per store and month, with subtotals per region and for the chain."""
    return store_reports.store_loss_report(
        read_input(spark, data_dir, "pos_transactions"), read_input(spark, data_dir, "store_master")
    )


def store_flag_combinations(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Warning signs that occur together on a store's sale lines more often than chance explains."""
    return store_reports.store_flag_combinations(read_input(spark, data_dir, "pos_transactions"), settings)


# ---- evaluation -----------------------------------------------------------------------------


def _labels(spark: SparkSession, data_dir: str):
    return read_optional_input(spark, data_dir, "anomaly_employees")


def employee_months_with_labels(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee's investigation outcome on every feature month."""
    feats = build_employee_features(spark, data_dir, settings).select(*KEYS)
    return evaluation.with_labels(feats, _labels(spark, data_dir)).select(*KEYS, "ground_truth", "fraud_type")


def _labelled_scores(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    risk = _fallback_risk(spark, data_dir, settings)
    return stored(evaluation.with_labels(risk, _labels(spark, data_dir)))


def threshold_metrics(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Confusion counts, precision, recall and false-positive rate at score 85."""
    return evaluation.threshold_metrics(_labelled_scores(spark, data_dir, settings), settings.high_cut)


def detection_tradeoff_curve(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Metrics at every distinct score used as the alert threshold."""
    return evaluation.tradeoff_curve(_labelled_scores(spark, data_dir, settings))


def best_alert_threshold(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The lowest threshold meeting recall >= 0.75 and false-positive rate <= 0.10."""
    curve = evaluation.tradeoff_curve(_labelled_scores(spark, data_dir, settings))
    return evaluation.best_threshold(curve, settings)


def detection_error_analysis(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Employee-months the score gets wrong at threshold 85."""
    errors = evaluation.error_analysis(_labelled_scores(spark, data_dir, settings), settings.high_cut)
    return errors.select(*KEYS, "error_type")


def missed_fraud_by_type(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Missed fraud employee-months at threshold 85 per fraud type."""
    errors = evaluation.error_analysis(_labelled_scores(spark, data_dir, settings), settings.high_cut)
    return evaluation.missed_by_fraud_type(errors)


def alert_threshold_recalibration(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Tune the threshold against outcomes and rewrite the bands; without labels, bands stay."""
    labels = _labels(spark, data_dir)
    risk = _fallback_risk(spark, data_dir, settings)
    if labels is None:
        return risk.select(*KEYS, "risk_score", "risk_flag")
    scored = stored(evaluation.with_labels(risk, labels))
    best = evaluation.best_threshold(evaluation.tradeoff_curve(scored), settings)
    return evaluation.recalibrated_flags(scored, best).select(*KEYS, "risk_score", "risk_flag")


# ---- inputs ---------------------------------------------------------------------------------


def input_checks(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """One status row per input table; see ``diagnostics.require_inputs`` to stop a run."""
    return diagnostics.input_checks(spark, data_dir)


def input_file_diagnostics(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Rows, stored columns and a sample row of each input table."""
    names = ["store_master", "employee_master", "pos_transactions", "anomaly_employees"]
    return diagnostics.table_profiles(spark, {n: table_path(data_dir, n) for n in names})


# ---- whole run ------------------------------------------------------------------------------


def risk_scoring_run(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Run the whole scoring job, writing its three outputs; returns the written employee risk."""
    from tillwatch.plans.scoring_run import run_scoring

    return run_scoring(spark, data_dir, fresh_path(spark, "scoring_run"), settings).employee_risk


# ---- sources, sinks and lookups -------------------------------------------------------------


def transactions_source(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """The sale lines with declared types (timestamps as wall-clock time, NaN as NULL)."""
    return read_input(spark, data_dir, "pos_transactions")


def optional_labels_source(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Investigation cases; an absent or unreadable table gives an empty one."""
    from tillwatch.sources.schemas import ANOMALY_EMPLOYEES

    labels = _labels(spark, data_dir)
    return labels if labels is not None else spark.createDataFrame([], ANOMALY_EMPLOYEES)


def employee_risk_csv(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT, out_path: str | None = None
) -> DataFrame:
    """Employee risk written as CSV with a header, replacing the table at ``out_path``, read back typed."""
    risk = _fallback_risk(spark, data_dir, settings)
    path = out_path or fresh_path(spark, "employee_risk_csv")
    return sinks.replace_table(risk, path, "csv")


def processed_features_with_store_lookup(
    spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT
) -> DataFrame:
    """Peer comparison of a feature table that carries no store: the home store is looked up first."""
    inp = load_inputs(spark, data_dir)
    monthly = features.rolling_sums(features.monthly_rates(features.employee_monthly_totals(inp.transactions, settings)), settings)
    return peers.processed_features(stored(monthly), inp.employees, settings)


def latest_patterns_with_store(spark: SparkSession, data_dir: str, settings: RiskSettings = DEFAULT) -> DataFrame:
    """Each employee's latest pattern counts with the home store from the employee master."""
    latest = latest_pattern_counts(spark, data_dir, settings)
    return patterns.with_home_store_of_employee(latest, read_input(spark, data_dir, "employee_master"))
