-- Payments and fraud by day, kind and age group, with subtotals.
-- uses: gold_transactions
SELECT grouping(event_day, kind, age_group)::INT AS rollup_level, event_day, kind, age_group,
    count(*) AS row_count, count(DISTINCT customer_id) AS customers, sum(amount) AS amount_sum,
    count(*) FILTER (is_fraud) AS fraud_rows, sum(if(is_fraud, amount, 0)) AS fraud_amount
FROM (SELECT *, event_date::DATE AS event_day FROM gold_transactions)
GROUP BY CUBE (event_day, kind, age_group)
HAVING count(*) > 0
