-- needs: employee_monthly_features
-- Per employee, each pattern count of its latest month where the count is known.
SELECT employee_id,
    CAST(coalesce(arg_max(high_discount_cash_count, year_month) FILTER (WHERE high_discount_cash_count IS NOT NULL), 0) AS BIGINT)
        AS high_discount_cash_count,
    CAST(coalesce(arg_max(refund_no_receipt_count, year_month) FILTER (WHERE refund_no_receipt_count IS NOT NULL), 0) AS BIGINT)
        AS refund_no_receipt_count
FROM employee_monthly_features
GROUP BY employee_id
