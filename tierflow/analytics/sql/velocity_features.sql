-- Each payment with its customer's activity just before it.
-- uses: timed_payments
SELECT id, customer_id, event_date, amount, count(*) OVER last_hour AS count_1h,
    count(*) OVER last_day AS count_24h, coalesce(sum(abs(amount)) OVER last_day, 0) AS amount_24h,
    t - max(t) OVER all_earlier AS seconds_since_previous
FROM (SELECT *, epoch(event_date)::BIGINT AS t FROM timed_payments)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY t),
    last_hour AS (in_order RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
    last_day AS (in_order RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
    all_earlier AS (in_order RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
