-- How many rows arrive how many days late.
-- uses: clean_payments, clean_reports
SELECT table_name, lag_days::INT AS lag_days, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY table_name ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT 'raw_transactions' AS table_name, first_day - event_date::DATE AS lag_days
    FROM clean_payments
    UNION ALL
    SELECT 'raw_fraud_reports', first_day - report_date::DATE FROM clean_reports
)
WHERE lag_days IS NOT NULL
GROUP BY table_name, lag_days
