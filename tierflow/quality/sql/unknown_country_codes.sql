-- The codes on payments that match no country.
-- uses: clean_payments, silver_countries
SELECT code, side, count(*) AS payment_count, sum(amount) AS amount_sum,
    (
        SELECT min(alpha3_code) FROM silver_countries
        WHERE lower(trim(alpha3_code)) = lower(trim(code))
    ) AS suggestion
FROM (
    SELECT amount, unnest(['origin', 'destination']) AS side,
        unnest([countryOrig, countryDest]) AS code
    FROM clean_payments
)
WHERE code NOT IN (SELECT alpha3_code FROM silver_countries)
GROUP BY code, side
