-- Landed customers with the column that later files add.
-- uses: landed_customers
SELECT id, status, risk_tier, ingestion_date FROM landed_customers
