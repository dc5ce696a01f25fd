-- Gold as if nothing had been loaded on New Year's Day.
WITH raw_countries AS (FROM raw_countries WHERE ingestion_date <> DATE '2024-01-01'),
raw_customers AS (FROM raw_customers WHERE ingestion_date <> DATE '2024-01-01'),
raw_fraud_reports AS (FROM raw_fraud_reports WHERE ingestion_date <> DATE '2024-01-01'),
raw_transactions AS (FROM raw_transactions WHERE ingestion_date <> DATE '2024-01-01')
SELECT * FROM {{gold_transactions}}
