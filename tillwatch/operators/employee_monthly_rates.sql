-- needs: employee_monthly_totals
-- Rates and averages of each employee-month.
SELECT
    employee_id,
    year_month,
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
