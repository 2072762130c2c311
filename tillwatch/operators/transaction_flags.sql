-- Month and fraud-pattern flags of every stored sale line, copies included.
SELECT
    transaction_id,
    line_number,
    employee_id,
    strftime(transaction_timestamp, '%Y-%m') AS year_month,
    CASE WHEN hour(transaction_timestamp) >= 20 THEN 1 ELSE 0 END AS is_late_night,
    CASE WHEN payment_type = 'Cash' THEN 1 ELSE 0 END AS is_cash,
    discount_amount / CASE WHEN item_price * quantity < 1 THEN 1.0 ELSE item_price * quantity END AS discount_pct,
    CASE WHEN discount_amount / CASE WHEN item_price * quantity < 1 THEN 1.0 ELSE item_price * quantity END > 0.3::DOUBLE
              AND payment_type = 'Cash' THEN 1 ELSE 0 END AS high_discount_cash,
    CASE WHEN refund_flag = 1 AND receipt_provided = 0 THEN 1 ELSE 0 END AS refund_no_receipt,
    CASE WHEN refund_flag = 1 AND item_price > 100.0::DOUBLE THEN 1 ELSE 0 END AS high_risk_refund
FROM pos_transactions
