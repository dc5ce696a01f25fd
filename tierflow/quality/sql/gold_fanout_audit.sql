-- The payment ids with several gold rows.
-- uses: gold_transactions
WITH shared AS (SELECT alpha3_code FROM silver_countries GROUP BY ALL HAVING count(*) > 1)
SELECT id, count(*) AS gold_rows, sum(amount) AS gold_amount,
    (SELECT count(*) FROM clean_payments AS p WHERE p.id = g.id) AS transaction_versions,
    (SELECT count(*) FROM clean_reports AS r WHERE r.id = g.id) AS report_versions,
    bool_or(countryOrig IN (FROM shared) OR countryDest IN (FROM shared)) AS shared_code
FROM gold_transactions AS g
GROUP BY id
HAVING count(*) > 1
