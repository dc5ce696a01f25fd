-- The first payments of known customers to new countries.
-- uses: clean_payments
SELECT customer_id, countryDest, first_seen,
    rank() OVER (PARTITION BY customer_id ORDER BY first_seen) - 1 AS known_destinations, max_amount
FROM (
    SELECT customer_id, countryDest, min(first_day) AS first_seen,
        first(amount ORDER BY first_day, amount DESC) AS max_amount
    FROM clean_payments
    GROUP BY ALL
)
QUALIFY known_destinations > 0
