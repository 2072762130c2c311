-- needs: transaction_flags
-- Every set of two or more of the eight signs, joined to the lines that carry it.
WITH l AS (
    SELECT DISTINCT p.transaction_id, p.line_number, p.store_id,
        list_filter([CASE WHEN f.is_cash = 1 THEN 'cash' END, CASE WHEN p.item_price > 100 THEN 'costly' END, CASE WHEN f.discount_pct > 0.3 THEN 'high_discount' END,
            CASE WHEN f.is_late_night = 1 THEN 'late_night' END, CASE WHEN p.receipt_provided = 0 THEN 'no_receipt' END, CASE WHEN p.override_flag = 1 THEN 'override' END,
            CASE WHEN p.refund_flag = 1 THEN 'refund' END, CASE WHEN p.void_flag = 1 THEN 'void' END], lambda x: x IS NOT NULL) AS carried
    FROM pos_transactions p JOIN transaction_flags f USING (transaction_id, line_number) WHERE p.store_id IS NOT NULL
),
names AS (SELECT ['cash', 'costly', 'high_discount', 'late_night', 'no_receipt', 'override', 'refund', 'void'] AS every),
sets AS (SELECT [every[i] FOR i IN range(1, 9) IF (m >> (i - 1)) & 1 = 1] AS signs FROM names, range(1, 256) r(m)),
c AS (SELECT l.store_id, s.signs, count(*) AS n FROM l JOIN sets s ON list_has_all(l.carried, s.signs) GROUP BY ALL),
t AS (SELECT store_id, count(*) AS lines FROM l GROUP BY store_id),
e AS (SELECT c.store_id, c.signs, c.n, t.lines, product(o.n / t.lines) AS chance
    FROM c JOIN t ON c.store_id = t.store_id JOIN c o ON o.store_id = c.store_id AND len(o.signs) = 1 AND list_contains(c.signs, o.signs[1])
    WHERE len(c.signs) > 1 GROUP BY ALL)
SELECT store_id, array_to_string(signs, '+') AS signs, n AS line_count, n / (lines * chance) AS lift FROM e WHERE n * 1000 >= lines
