-- Each customer's runs of payments without a pause of over half an hour.
-- uses: timed_payments
WITH pauses AS (
    SELECT *, event_date > lag(event_date) OVER in_order + INTERVAL 1800 SECONDS AS after_pause
    FROM timed_payments
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_date)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_date) AS n
    FROM pauses
)
SELECT customer_id, min(event_date) AS first_event, max(event_date) AS last_event,
    count(*) AS payment_count, sum(amount) AS amount_sum
FROM numbered
GROUP BY customer_id, n
