-- Status of each input table: 'ok' with rows, 'empty' without.
SELECT 'pos_transactions' AS table_name, true AS required, CAST(count(*) AS BIGINT) AS row_count,
    CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END AS status FROM pos_transactions
UNION ALL
SELECT 'employee_master', true, CAST(count(*) AS BIGINT), CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END FROM employee_master
UNION ALL
SELECT 'store_master', true, CAST(count(*) AS BIGINT), CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END FROM store_master
UNION ALL
SELECT 'anomaly_employees', false, CAST(count(*) AS BIGINT), CASE WHEN count(*) > 0 THEN 'ok' ELSE 'empty' END FROM anomaly_employees
