-- The rows that go with the closed customers.
-- uses: silver_customers
WITH closed AS (SELECT id FROM silver_customers WHERE status = 'closed'),
paid AS (SELECT id FROM raw_transactions WHERE customer_id IN (FROM closed)),
fates AS (
    SELECT 'raw_customers' AS table_name, id IN (FROM closed) AS removed FROM raw_customers
    UNION ALL SELECT 'raw_transactions', customer_id IN (FROM closed) FROM raw_transactions
    UNION ALL SELECT 'raw_fraud_reports', id IN (FROM paid) FROM raw_fraud_reports
)
SELECT names.table_name, count(fates.table_name) AS rows_before,
    count(*) FILTER (removed) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM (VALUES ('raw_customers'), ('raw_transactions'), ('raw_fraud_reports')) AS names (table_name)
LEFT JOIN fates ON fates.table_name = names.table_name
GROUP BY names.table_name
