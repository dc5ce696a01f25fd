-- Silver customers with an optional risk tier. Empty text stands in for its nulls.
-- uses: landed_customers
WITH raw_customers AS (
    SELECT * REPLACE (coalesce(risk_tier, '') AS risk_tier) FROM landed_customers
)
SELECT * REPLACE (nullif(risk_tier, '') AS risk_tier) FROM {{silver_customers}}
