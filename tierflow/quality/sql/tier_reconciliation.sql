-- Rows and money per load day in each tier.
-- uses: clean_payments, clean_reports, silver_customers, silver_countries
WITH silver AS (
    SELECT p.*, row_number() OVER () AS n
    FROM clean_payments AS p LEFT JOIN clean_reports USING (id)
),
gold AS (
    SELECT silver.*
    FROM silver
    JOIN silver_customers AS payer ON payer.id = customer_id
    JOIN silver_countries AS origin ON origin.alpha3_code = countryOrig
    JOIN silver_countries AS destination ON destination.alpha3_code = countryDest
),
entries AS (
    SELECT 'bronze' AS tier, ingestion_date, if(isnan(amount), 0, amount) AS amount
    FROM raw_transactions
    UNION ALL SELECT 'clean', first_day, amount FROM clean_payments
    UNION ALL SELECT 'silver', first_day, amount FROM silver
    UNION ALL SELECT 'orphan', first_day, amount FROM silver ANTI JOIN gold USING (n)
    UNION ALL SELECT 'gold', first_day, amount FROM gold
)
SELECT ingestion_date,
    count(*) FILTER (tier = 'bronze') AS bronze_rows,
    coalesce(sum(amount) FILTER (tier = 'bronze'), 0) AS bronze_amount,
    count(*) FILTER (tier = 'clean') AS clean_rows,
    coalesce(sum(amount) FILTER (tier = 'clean'), 0) AS clean_amount,
    count(*) FILTER (tier = 'silver') AS silver_rows,
    coalesce(sum(amount) FILTER (tier = 'silver'), 0) AS silver_amount,
    count(*) FILTER (tier = 'orphan') AS orphan_rows,
    count(*) FILTER (tier = 'gold') AS gold_rows,
    coalesce(sum(amount) FILTER (tier = 'gold'), 0) AS gold_amount
FROM entries
GROUP BY ingestion_date
