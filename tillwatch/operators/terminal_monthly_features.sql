-- Line counts, flag sums and rates per till, line store and month.
WITH lines AS (
    SELECT DISTINCT ON (transaction_id, line_number) *
    FROM pos_transactions
    WHERE transaction_timestamp IS NOT NULL
),
totals AS (
    SELECT
        pos_terminal_id,
        store_id,
        strftime(transaction_timestamp, '%Y-%m') AS year_month,
        CAST(count(*) AS BIGINT) AS transaction_count,
        CAST(coalesce(sum(refund_flag), 0) AS BIGINT) AS refund_count,
        CAST(coalesce(sum(void_flag), 0) AS BIGINT) AS void_count,
        CAST(coalesce(sum(override_flag), 0) AS BIGINT) AS override_count,
        coalesce(sum(final_price), 0.0)::DOUBLE AS total_final_price
    FROM lines
    GROUP BY ALL
)
SELECT *,
    refund_count / transaction_count AS refund_rate,
    void_count / transaction_count AS void_rate,
    override_count / transaction_count AS override_rate
FROM totals
