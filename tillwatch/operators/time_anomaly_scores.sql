-- needs: employee_monthly_features
-- Late-night share ranked within the store.
SELECT employee_id, year_month, store_id,
    CASE WHEN late_night_txn_pct IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY late_night_txn_pct ASC NULLS LAST) + count(late_night_txn_pct) OVER (PARTITION BY store_id ORDER BY late_night_txn_pct ASC NULLS LAST)) / (2.0 * count(late_night_txn_pct) OVER (PARTITION BY store_id)) END AS time_anomaly
FROM employee_monthly_features
