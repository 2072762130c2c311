-- Refunds for which no earlier sale of the article exists in the store.
WITH l AS (SELECT DISTINCT transaction_id, line_number, store_id, employee_id, transaction_timestamp, sku, refund_amount, receipt_provided, refund_flag, void_flag
    FROM pos_transactions WHERE transaction_timestamp IS NOT NULL AND store_id IS NOT NULL),
s AS (SELECT * FROM l WHERE coalesce(refund_flag, 0) <> 1 AND coalesce(void_flag, 0) <> 1)
SELECT transaction_id, line_number, store_id, employee_id, transaction_timestamp, sku, refund_amount, receipt_provided,
    EXISTS (SELECT 1 FROM s WHERE s.sku = r.sku AND s.store_id <> r.store_id AND s.transaction_timestamp < r.transaction_timestamp) AS sold_elsewhere
FROM l r
WHERE refund_flag = 1
    AND NOT EXISTS (SELECT 1 FROM s WHERE s.sku = r.sku AND s.store_id = r.store_id AND s.transaction_timestamp < r.transaction_timestamp)
