-- What readers of gold and of its export see after each of four runs, of which two fail.
-- uses: gold_transactions
WITH earlier AS (
    WITH raw_countries AS (FROM raw_countries WHERE ingestion_date <= DATE '2023-12-31'),
    raw_customers AS (FROM raw_customers WHERE ingestion_date <= DATE '2023-12-31'),
    raw_fraud_reports AS (FROM raw_fraud_reports WHERE ingestion_date <= DATE '2023-12-31'),
    raw_transactions AS (FROM raw_transactions WHERE ingestion_date <= DATE '2023-12-31')
    SELECT * FROM {{gold_transactions}}
),
readings (run_no, target, is_new) AS (
    VALUES (1, 'gold', false), (2, 'gold', false), (3, 'gold', true), (4, 'gold', true),
        (1, 'export', false), (2, 'export', false), (3, 'export', false), (4, 'export', true)
)
SELECT run_no, target, countryOrig, count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows,
    sum(amount) AS amount_sum
FROM readings
JOIN (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM gold_transactions)
    USING (is_new)
GROUP BY ALL
