-- needs: employee_monthly_features
-- The five clustering features centred and scaled by the population std over all rows.
SELECT employee_id, year_month,
    CASE WHEN coalesce(stddev_pop(coalesce(refund_rate, 0.0)) OVER (), 0) = 0 THEN 0.0 ELSE (coalesce(refund_rate, 0.0) - avg(coalesce(refund_rate, 0.0)) OVER ()) / stddev_pop(coalesce(refund_rate, 0.0)) OVER () END AS std_refund_rate,
    CASE WHEN coalesce(stddev_pop(coalesce(void_rate, 0.0)) OVER (), 0) = 0 THEN 0.0 ELSE (coalesce(void_rate, 0.0) - avg(coalesce(void_rate, 0.0)) OVER ()) / stddev_pop(coalesce(void_rate, 0.0)) OVER () END AS std_void_rate,
    CASE WHEN coalesce(stddev_pop(coalesce(override_rate, 0.0)) OVER (), 0) = 0 THEN 0.0 ELSE (coalesce(override_rate, 0.0) - avg(coalesce(override_rate, 0.0)) OVER ()) / stddev_pop(coalesce(override_rate, 0.0)) OVER () END AS std_override_rate,
    CASE WHEN coalesce(stddev_pop(coalesce(avg_discount_pct, 0.0)) OVER (), 0) = 0 THEN 0.0 ELSE (coalesce(avg_discount_pct, 0.0) - avg(coalesce(avg_discount_pct, 0.0)) OVER ()) / stddev_pop(coalesce(avg_discount_pct, 0.0)) OVER () END AS std_avg_discount_pct,
    CASE WHEN coalesce(stddev_pop(coalesce(cash_rate, 0.0)) OVER (), 0) = 0 THEN 0.0 ELSE (coalesce(cash_rate, 0.0) - avg(coalesce(cash_rate, 0.0)) OVER ()) / stddev_pop(coalesce(cash_rate, 0.0)) OVER () END AS std_cash_rate
FROM employee_monthly_features
