-- Silver customers, with the country that each had a week before.
-- uses: silver_customers
WITH earlier AS (
    WITH raw_customers AS (FROM raw_customers WHERE ingestion_date <= DATE '2024-01-07')
    SELECT id, country AS previous_country FROM {{silver_customers}}
)
SELECT * FROM silver_customers LEFT JOIN earlier USING (id)
