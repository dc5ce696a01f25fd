-- Gold without personal details.
-- uses: gold_transactions
SELECT countryOrig, id, sha256('example-secret:' || customer_id) AS customer_token,
    sha256('example-secret:' || accountDest) AS payee_token, age_group, kind, amount,
    event_date::DATE AS event_day, countryDest, is_fraud
FROM gold_transactions
