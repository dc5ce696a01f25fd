-- Each current customer's payments in summary.
-- uses: silver_customers, flagged_payments
WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, countryDest) AS visits FROM flagged_payments
)
SELECT c.id AS customer_id, count(paid.id) AS payment_count, count(*) FILTER (fraud) AS fraud_count,
    coalesce(sum(amount), 0) AS amount_sum, median(amount) AS median_amount,
    count(DISTINCT countryDest) AS destinations,
    first(countryDest ORDER BY visits DESC, countryDest) AS top_destination,
    max(event_date) AS last_event
FROM silver_customers AS c LEFT JOIN paid ON paid.customer_id = c.id
GROUP BY c.id
