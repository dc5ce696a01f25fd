-- The sliding ten-minute windows with five or more payments by one customer.
-- uses: timed_payments
SELECT customer_id, time_bucket(INTERVAL 5 MINUTES, event_date) - to_minutes(back) AS window_start,
    count(*) AS payment_count, sum(amount) AS amount_sum
FROM (SELECT *, unnest([0, 5]) AS back FROM timed_payments)
GROUP BY ALL
HAVING count(*) >= 5
