-- needs: employee_monthly_totals
-- Sums over the current and two previous observed months of each employee.
SELECT
    employee_id,
    year_month,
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
FROM employee_monthly_totals
