-- needs: latest_pattern_counts
-- Per home store, sums of the employees' latest pattern counts.
SELECT e.store_id,
    CAST(sum(l.high_discount_cash_count) AS BIGINT) AS high_discount_cash_total,
    CAST(sum(l.refund_no_receipt_count) AS BIGINT) AS refund_no_receipt_total,
    CAST(sum(l.high_discount_cash_count) + sum(l.refund_no_receipt_count) AS BIGINT) AS total_patterns
FROM latest_pattern_counts l
LEFT JOIN (SELECT DISTINCT ON (employee_id) employee_id, store_id FROM employee_master) e USING (employee_id)
GROUP BY e.store_id
