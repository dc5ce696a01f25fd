-- The silver payments that fail a lookup.
-- uses: silver_transactions, silver_customers, silver_countries
SELECT *
FROM (
    SELECT id, customer_id, countryOrig, countryDest, amount,
        customer_id NOT IN (SELECT id FROM silver_customers) AS missing_customer,
        countryOrig NOT IN (SELECT alpha3_code FROM silver_countries) AS missing_origin,
        countryDest NOT IN (SELECT alpha3_code FROM silver_countries) AS missing_destination
    FROM silver_transactions
)
WHERE missing_customer OR missing_origin OR missing_destination
