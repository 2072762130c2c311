-- needs: employee_monthly_features
-- Average rank of ties within the store over the store's non-null count.
SELECT employee_id, year_month, store_id,
    CASE WHEN refund_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(refund_rate, 12) ASC NULLS LAST) + count(refund_rate) OVER (PARTITION BY store_id ORDER BY round(refund_rate, 12) ASC NULLS LAST)) / (2.0 * count(refund_rate) OVER (PARTITION BY store_id)) END AS refund_rate_percentile,
    CASE WHEN void_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(void_rate, 12) ASC NULLS LAST) + count(void_rate) OVER (PARTITION BY store_id ORDER BY round(void_rate, 12) ASC NULLS LAST)) / (2.0 * count(void_rate) OVER (PARTITION BY store_id)) END AS void_rate_percentile,
    CASE WHEN override_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(override_rate, 12) ASC NULLS LAST) + count(override_rate) OVER (PARTITION BY store_id ORDER BY round(override_rate, 12) ASC NULLS LAST)) / (2.0 * count(override_rate) OVER (PARTITION BY store_id)) END AS override_rate_percentile,
    CASE WHEN avg_discount_pct IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(avg_discount_pct, 12) ASC NULLS LAST) + count(avg_discount_pct) OVER (PARTITION BY store_id ORDER BY round(avg_discount_pct, 12) ASC NULLS LAST)) / (2.0 * count(avg_discount_pct) OVER (PARTITION BY store_id)) END AS avg_discount_pct_percentile,
    CASE WHEN cash_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(cash_rate, 12) ASC NULLS LAST) + count(cash_rate) OVER (PARTITION BY store_id ORDER BY round(cash_rate, 12) ASC NULLS LAST)) / (2.0 * count(cash_rate) OVER (PARTITION BY store_id)) END AS cash_rate_percentile,
    CASE WHEN no_receipt_refund_rate IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY store_id ORDER BY round(no_receipt_refund_rate, 12) ASC NULLS LAST) + count(no_receipt_refund_rate) OVER (PARTITION BY store_id ORDER BY round(no_receipt_refund_rate, 12) ASC NULLS LAST)) / (2.0 * count(no_receipt_refund_rate) OVER (PARTITION BY store_id)) END AS no_receipt_refund_rate_percentile
FROM employee_monthly_features
