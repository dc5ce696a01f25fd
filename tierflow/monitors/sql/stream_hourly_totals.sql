-- Payment totals per hour and origin country.
-- uses: timed_payments
SELECT date_trunc('hour', event_date) AS hour_start, countryOrig, count(*) AS payment_count,
    sum(amount) AS amount_sum, max(amount) AS max_amount
FROM timed_payments
GROUP BY ALL
