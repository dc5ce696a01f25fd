-- The rows by which gold differs from its snapshot of a week before.
-- uses: gold_transactions
WITH earlier AS (
    WITH raw_countries AS (FROM raw_countries WHERE ingestion_date <= DATE '2024-01-07'),
    raw_customers AS (FROM raw_customers WHERE ingestion_date <= DATE '2024-01-07'),
    raw_fraud_reports AS (FROM raw_fraud_reports WHERE ingestion_date <= DATE '2024-01-07'),
    raw_transactions AS (FROM raw_transactions WHERE ingestion_date <= DATE '2024-01-07')
    SELECT * FROM {{gold_transactions}}
)
SELECT *, 'insert' AS change_type FROM (FROM gold_transactions EXCEPT ALL FROM earlier)
UNION ALL
SELECT *, 'delete' FROM (FROM earlier EXCEPT ALL FROM gold_transactions)
