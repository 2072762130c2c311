-- needs: store_pattern_totals
-- Per store, both pattern totals as a map and their sum.
SELECT store_id,
    MAP(['high_discount_cash_count', 'refund_no_receipt_count'], [high_discount_cash_total, refund_no_receipt_total])
        AS top_patterns,
    total_patterns
FROM store_pattern_totals
