-- Each day's payments before and after the later loads.
-- uses: clean_payments
SELECT event_date::DATE AS event_day,
    count(*) FILTER (first_day <= DATE '2024-01-07') AS rows_before, count(*) AS rows_after,
    sum(amount) AS amount_after, rows_after > rows_before AS changed
FROM clean_payments
GROUP BY event_day
