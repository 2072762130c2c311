-- Per employee, all-time cash lines whose discount exceeds 30 percent of max(final price, 1).
SELECT employee_id, CAST(count(*) AS BIGINT) AS pattern_count
FROM (SELECT DISTINCT ON (transaction_id, line_number) * FROM pos_transactions)
WHERE employee_id IS NOT NULL
  AND payment_type = 'Cash'
  AND discount_amount / CASE WHEN final_price < 1 THEN 1.0 ELSE final_price END > 0.3::DOUBLE
GROUP BY employee_id
