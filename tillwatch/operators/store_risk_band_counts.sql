-- needs: employee_risk_cluster_fallback
-- Per store and month: rows per band and the most common reason among High rows.
WITH g AS (
    SELECT store_id, year_month,
        CAST(count(*) AS BIGINT) AS employee_months,
        CAST(count(*) FILTER (WHERE risk_flag = 'Monitor') AS BIGINT) AS monitor_count,
        CAST(count(*) FILTER (WHERE risk_flag = 'Moderate') AS BIGINT) AS moderate_count,
        CAST(count(*) FILTER (WHERE risk_flag = 'High') AS BIGINT) AS high_count,
        count(*) FILTER (WHERE risk_flag = 'High' AND reason_code = 'refund') AS n_refund,
        count(*) FILTER (WHERE risk_flag = 'High' AND reason_code = 'void') AS n_void,
        count(*) FILTER (WHERE risk_flag = 'High' AND reason_code = 'override') AS n_override,
        count(*) FILTER (WHERE risk_flag = 'High' AND reason_code = 'cluster') AS n_cluster,
        count(*) FILTER (WHERE risk_flag = 'High' AND reason_code = 'time') AS n_time
    FROM employee_risk_cluster_fallback
    GROUP BY store_id, year_month
)
SELECT store_id, year_month, employee_months, monitor_count, moderate_count, high_count,
    CASE WHEN high_count = 0 THEN NULL
         WHEN n_refund = greatest(n_refund, n_void, n_override, n_cluster, n_time) THEN 'refund'
         WHEN n_void = greatest(n_refund, n_void, n_override, n_cluster, n_time) THEN 'void'
         WHEN n_override = greatest(n_refund, n_void, n_override, n_cluster, n_time) THEN 'override'
         WHEN n_cluster = greatest(n_refund, n_void, n_override, n_cluster, n_time) THEN 'cluster'
         ELSE 'time' END AS top_reason
FROM g
