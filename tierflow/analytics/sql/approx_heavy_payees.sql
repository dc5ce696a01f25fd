-- The accounts that receive at least 0.2 percent of all payments.
-- uses: clean_payments
SELECT accountDest, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM clean_payments
GROUP BY accountDest
QUALIFY estimated_count * 500 >= total_rows
