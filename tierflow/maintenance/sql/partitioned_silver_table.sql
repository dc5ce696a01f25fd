-- Clean payments and their money per day.
-- uses: clean_payments
SELECT event_date::DATE AS event_day, count(*) AS row_count, sum(amount) AS amount_sum
FROM clean_payments
GROUP BY ALL
