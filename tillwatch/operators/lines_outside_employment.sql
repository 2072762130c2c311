-- Lines of unknown employees, or dated outside their employment.
WITH l AS (SELECT DISTINCT transaction_id, line_number, employee_id, store_id, pos_terminal_id, transaction_timestamp, final_price FROM pos_transactions WHERE employee_id IS NOT NULL),
e AS (SELECT DISTINCT employee_id, hire_date, termination_date FROM employee_master),
j AS (
    SELECT l.*, e.hire_date, e.termination_date, CAST(l.transaction_timestamp AS DATE) AS day,
        CASE WHEN e.employee_id IS NULL THEN 'unknown'
            WHEN CAST(l.transaction_timestamp AS DATE) < e.hire_date THEN 'before_hire'
            WHEN CAST(l.transaction_timestamp AS DATE) > e.termination_date THEN 'after_termination' END AS reason
    FROM l LEFT JOIN e ON l.employee_id = e.employee_id
)
SELECT transaction_id, line_number, employee_id, store_id, pos_terminal_id, transaction_timestamp, final_price, reason,
    CAST(CASE reason WHEN 'before_hire' THEN hire_date - day WHEN 'after_termination' THEN day - termination_date END AS INTEGER) AS days_outside
FROM j WHERE reason IS NOT NULL
