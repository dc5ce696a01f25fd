-- How each stage ends without the customer files, and then with them.
-- uses: full_refresh, stream_landing_to_silver
WITH raw_countries AS (FROM bronze_countries),
raw_customers AS (FROM bronze_customers),
stages (stage, first_status, row_count) AS (
    SELECT 'bronze_countries', 'succeeded', count(*) FROM bronze_countries
    UNION ALL SELECT 'bronze_customers', 'failed', count(*) FROM bronze_customers
    UNION ALL SELECT 'bronze_fraud_reports', 'succeeded', count(*) FROM bronze_fraud_reports
    UNION ALL SELECT 'bronze_transactions', 'succeeded', count(*) FROM bronze_transactions
    UNION ALL SELECT 'silver_countries', 'succeeded', count(*) FROM {{silver_countries}}
    UNION ALL SELECT 'silver_customers', 'skipped', count(*) FROM {{silver_customers}}
    UNION ALL SELECT 'silver_transactions', 'succeeded', count(*) FROM stream_landing_to_silver
    UNION ALL SELECT 'gold_transactions', 'skipped', count(*) FROM full_refresh
    UNION ALL SELECT 'publish_gold', 'skipped', count(*) FROM full_refresh
)
SELECT 1 AS run_no, stage, first_status AS status,
    if(first_status = 'succeeded', row_count, NULL) AS row_count
FROM stages
UNION ALL
SELECT 2, stage, 'succeeded', row_count FROM stages
