-- needs: employee_monthly_totals
-- The employee-month feature table: totals, rates, rolling sums and master attributes.
WITH rated AS (
    SELECT *,
        refund_count / transaction_count AS refund_rate,
        void_count / transaction_count AS void_rate,
        override_count / transaction_count AS override_rate,
        sum_discount_pct / transaction_count AS avg_discount_pct,
        cash_count / transaction_count AS cash_rate,
        refund_no_receipt_count / greatest(refund_count, 1) AS no_receipt_refund_rate,
        high_discount_cash_count / transaction_count AS high_discount_cash_rate,
        total_final_price / transaction_count AS avg_transaction_value,
        late_night_count / transaction_count AS late_night_txn_pct,
        high_risk_refund_count / greatest(refund_count, 1) AS high_risk_sku_refund_ratio,
        transaction_count AS transaction_frequency
    FROM employee_monthly_totals
),
rolled AS (
    SELECT *,
        CAST(sum(refund_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_refund_count,
        CAST(sum(void_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_void_count,
        CAST(sum(override_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_override_count,
        CAST(sum(transaction_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_transaction_count,
        CAST(sum(cash_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_cash_count,
        CAST(sum(refund_no_receipt_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_refund_no_receipt_count,
        CAST(sum(high_discount_cash_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_high_discount_cash_count,
        CAST(sum(late_night_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_late_night_count,
        CAST(sum(high_risk_refund_count) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling90_high_risk_refund_count,
        CAST(sum(sum_discount_pct) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling90_sum_discount_pct,
        CAST(sum(total_final_price) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling90_total_final_price,
        CAST(sum(total_discount) OVER (PARTITION BY employee_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling90_total_discount
    FROM rated
),
employees AS (
    SELECT DISTINCT ON (employee_id) * FROM employee_master WHERE store_id IS NOT NULL
)
SELECT
    r.*,
    e.store_id, e.employee_name, e.job_role, e.employment_type, e.hire_date, e.termination_date,
    s.store_name, s.region, s.city, s.store_format, s.square_meters, s.opened_date
FROM rolled r
JOIN employees e USING (employee_id)
JOIN store_master s ON s.store_id = e.store_id
