-- Gold over the landed files, all loaded on one day.
-- uses: bronze_countries, bronze_customers, bronze_fraud_reports, bronze_transactions
WITH raw_countries AS (SELECT * REPLACE (0 AS ingestion_date) FROM bronze_countries),
raw_customers AS (SELECT * REPLACE (0 AS ingestion_date) FROM bronze_customers),
raw_fraud_reports AS (SELECT * FROM bronze_fraud_reports),
raw_transactions AS (SELECT * EXCLUDE (_corrupt_record) FROM bronze_transactions)
SELECT * FROM {{gold_transactions}}
