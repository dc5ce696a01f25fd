-- Payments and fraud per pair of countries.
-- uses: gold_transactions
SELECT countryOrig, countryOrig_name, countryDest, countryDest_name,
    count(*) AS row_count, count(DISTINCT customer_id) AS customers, sum(amount) AS amount_sum,
    count(*) FILTER (is_fraud) AS fraud_rows, sum(if(is_fraud, amount, 0)) AS fraud_amount,
    avg(is_fraud::INT) AS fraud_rate
FROM gold_transactions
GROUP BY ALL
