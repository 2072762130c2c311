-- needs: employee_monthly_features, global_iqr_fences
-- Peer statistics, percentiles, three outlier flags per rate and the time anomaly.
WITH s1 AS (
    SELECT employee_id, year_month, store_id, refund_rate, void_rate, override_rate, avg_discount_pct, cash_rate, no_receipt_refund_rate, late_night_txn_pct,
        avg(refund_rate) OVER s AS refund_rate_store_mean,
        coalesce(stddev_samp(refund_rate) OVER s, 0.0) AS refund_rate_store_std,
        avg(void_rate) OVER s AS void_rate_store_mean,
        coalesce(stddev_samp(void_rate) OVER s, 0.0) AS void_rate_store_std,
        avg(override_rate) OVER s AS override_rate_store_mean,
        coalesce(stddev_samp(override_rate) OVER s, 0.0) AS override_rate_store_std,
        avg(avg_discount_pct) OVER s AS avg_discount_pct_store_mean,
        coalesce(stddev_samp(avg_discount_pct) OVER s, 0.0) AS avg_discount_pct_store_std,
        avg(cash_rate) OVER s AS cash_rate_store_mean,
        coalesce(stddev_samp(cash_rate) OVER s, 0.0) AS cash_rate_store_std,
        avg(no_receipt_refund_rate) OVER s AS no_receipt_refund_rate_store_mean,
        coalesce(stddev_samp(no_receipt_refund_rate) OVER s, 0.0) AS no_receipt_refund_rate_store_std,
        CASE WHEN refund_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(refund_rate, 12) ASC NULLS LAST) + count(refund_rate) OVER (PARTITION BY store_id ORDER BY round(refund_rate, 12) ASC NULLS LAST)) / (2.0 * count(refund_rate) OVER (PARTITION BY store_id)) END AS refund_rate_percentile,
        CASE WHEN void_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(void_rate, 12) ASC NULLS LAST) + count(void_rate) OVER (PARTITION BY store_id ORDER BY round(void_rate, 12) ASC NULLS LAST)) / (2.0 * count(void_rate) OVER (PARTITION BY store_id)) END AS void_rate_percentile,
        CASE WHEN override_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(override_rate, 12) ASC NULLS LAST) + count(override_rate) OVER (PARTITION BY store_id ORDER BY round(override_rate, 12) ASC NULLS LAST)) / (2.0 * count(override_rate) OVER (PARTITION BY store_id)) END AS override_rate_percentile,
        CASE WHEN avg_discount_pct IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(avg_discount_pct, 12) ASC NULLS LAST) + count(avg_discount_pct) OVER (PARTITION BY store_id ORDER BY round(avg_discount_pct, 12) ASC NULLS LAST)) / (2.0 * count(avg_discount_pct) OVER (PARTITION BY store_id)) END AS avg_discount_pct_percentile,
        CASE WHEN cash_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(cash_rate, 12) ASC NULLS LAST) + count(cash_rate) OVER (PARTITION BY store_id ORDER BY round(cash_rate, 12) ASC NULLS LAST)) / (2.0 * count(cash_rate) OVER (PARTITION BY store_id)) END AS cash_rate_percentile,
        CASE WHEN no_receipt_refund_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(no_receipt_refund_rate, 12) ASC NULLS LAST) + count(no_receipt_refund_rate) OVER (PARTITION BY store_id ORDER BY round(no_receipt_refund_rate, 12) ASC NULLS LAST)) / (2.0 * count(no_receipt_refund_rate) OVER (PARTITION BY store_id)) END AS no_receipt_refund_rate_percentile,
        CASE WHEN late_night_txn_pct IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(late_night_txn_pct, 12) ASC NULLS LAST) + count(late_night_txn_pct) OVER (PARTITION BY store_id ORDER BY round(late_night_txn_pct, 12) ASC NULLS LAST)) / (2.0 * count(late_night_txn_pct) OVER (PARTITION BY store_id)) END AS time_anomaly
    FROM employee_monthly_features
    WINDOW s AS (PARTITION BY store_id)
),
p AS (
    SELECT *,
        (refund_rate - refund_rate_store_mean) / CASE WHEN refund_rate_store_std < 0.000001 THEN 0.000001 ELSE refund_rate_store_std END AS refund_rate_zscore,
        (void_rate - void_rate_store_mean) / CASE WHEN void_rate_store_std < 0.000001 THEN 0.000001 ELSE void_rate_store_std END AS void_rate_zscore,
        (override_rate - override_rate_store_mean) / CASE WHEN override_rate_store_std < 0.000001 THEN 0.000001 ELSE override_rate_store_std END AS override_rate_zscore,
        (avg_discount_pct - avg_discount_pct_store_mean) / CASE WHEN avg_discount_pct_store_std < 0.000001 THEN 0.000001 ELSE avg_discount_pct_store_std END AS avg_discount_pct_zscore,
        (cash_rate - cash_rate_store_mean) / CASE WHEN cash_rate_store_std < 0.000001 THEN 0.000001 ELSE cash_rate_store_std END AS cash_rate_zscore,
        (no_receipt_refund_rate - no_receipt_refund_rate_store_mean) / CASE WHEN no_receipt_refund_rate_store_std < 0.000001 THEN 0.000001 ELSE no_receipt_refund_rate_store_std END AS no_receipt_refund_rate_zscore
    FROM s1
)
SELECT p.employee_id, p.year_month, p.store_id, p.refund_rate, p.void_rate, p.override_rate, p.avg_discount_pct, p.cash_rate, p.no_receipt_refund_rate, p.late_night_txn_pct,
    p.refund_rate_store_mean, p.refund_rate_store_std, p.refund_rate_zscore, p.refund_rate_percentile, p.void_rate_store_mean, p.void_rate_store_std, p.void_rate_zscore, p.void_rate_percentile, p.override_rate_store_mean, p.override_rate_store_std, p.override_rate_zscore, p.override_rate_percentile, p.avg_discount_pct_store_mean, p.avg_discount_pct_store_std, p.avg_discount_pct_zscore, p.avg_discount_pct_percentile, p.cash_rate_store_mean, p.cash_rate_store_std, p.cash_rate_zscore, p.cash_rate_percentile, p.no_receipt_refund_rate_store_mean, p.no_receipt_refund_rate_store_std, p.no_receipt_refund_rate_zscore, p.no_receipt_refund_rate_percentile,
    CASE WHEN abs(p.refund_rate_zscore) > 2.5 THEN 1 ELSE 0 END AS refund_rate_outlier_z,
    CASE WHEN p.refund_rate < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'refund_rate') OR p.refund_rate > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'refund_rate') THEN 1 ELSE 0 END AS refund_rate_outlier_iqr,
    CASE WHEN p.refund_rate_percentile > 0.95 THEN 1 ELSE 0 END AS refund_rate_outlier_pct,
    CASE WHEN abs(p.void_rate_zscore) > 2.5 THEN 1 ELSE 0 END AS void_rate_outlier_z,
    CASE WHEN p.void_rate < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'void_rate') OR p.void_rate > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'void_rate') THEN 1 ELSE 0 END AS void_rate_outlier_iqr,
    CASE WHEN p.void_rate_percentile > 0.95 THEN 1 ELSE 0 END AS void_rate_outlier_pct,
    CASE WHEN abs(p.override_rate_zscore) > 2.5 THEN 1 ELSE 0 END AS override_rate_outlier_z,
    CASE WHEN p.override_rate < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'override_rate') OR p.override_rate > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'override_rate') THEN 1 ELSE 0 END AS override_rate_outlier_iqr,
    CASE WHEN p.override_rate_percentile > 0.95 THEN 1 ELSE 0 END AS override_rate_outlier_pct,
    CASE WHEN abs(p.avg_discount_pct_zscore) > 2.5 THEN 1 ELSE 0 END AS avg_discount_pct_outlier_z,
    CASE WHEN p.avg_discount_pct < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'avg_discount_pct') OR p.avg_discount_pct > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'avg_discount_pct') THEN 1 ELSE 0 END AS avg_discount_pct_outlier_iqr,
    CASE WHEN p.avg_discount_pct_percentile > 0.95 THEN 1 ELSE 0 END AS avg_discount_pct_outlier_pct,
    CASE WHEN abs(p.cash_rate_zscore) > 2.5 THEN 1 ELSE 0 END AS cash_rate_outlier_z,
    CASE WHEN p.cash_rate < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'cash_rate') OR p.cash_rate > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'cash_rate') THEN 1 ELSE 0 END AS cash_rate_outlier_iqr,
    CASE WHEN p.cash_rate_percentile > 0.95 THEN 1 ELSE 0 END AS cash_rate_outlier_pct,
    CASE WHEN abs(p.no_receipt_refund_rate_zscore) > 2.5 THEN 1 ELSE 0 END AS no_receipt_refund_rate_outlier_z,
    CASE WHEN p.no_receipt_refund_rate < (SELECT lower_fence FROM global_iqr_fences WHERE metric = 'no_receipt_refund_rate') OR p.no_receipt_refund_rate > (SELECT upper_fence FROM global_iqr_fences WHERE metric = 'no_receipt_refund_rate') THEN 1 ELSE 0 END AS no_receipt_refund_rate_outlier_iqr,
    CASE WHEN p.no_receipt_refund_rate_percentile > 0.95 THEN 1 ELSE 0 END AS no_receipt_refund_rate_outlier_pct,
    p.time_anomaly
FROM p
