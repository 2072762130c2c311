-- Per employee, all-time refund lines given without a receipt.
SELECT employee_id, CAST(count(*) AS BIGINT) AS pattern_count
FROM (SELECT DISTINCT ON (transaction_id, line_number) * FROM pos_transactions)
WHERE employee_id IS NOT NULL AND refund_flag = 1 AND receipt_provided = 0
GROUP BY employee_id
