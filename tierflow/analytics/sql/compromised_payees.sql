-- Per payee, the customers whose first fraud came within a week of paying it.
-- uses: flagged_payments
WITH visits AS (
    SELECT *, min(event_date) FILTER (fraud) OVER (PARTITION BY customer_id) AS first_fraud
    FROM flagged_payments
    WHERE event_date IS NOT NULL
    QUALIFY (event_date >= first_fraud) IS NOT TRUE
),
payees AS (
    SELECT accountDest, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (first_fraud <= event_date + INTERVAL 7 DAYS) AS victims
    FROM visits
    GROUP BY accountDest
)
SELECT * EXCLUDE (rate),
    (victims / customers - rate) / nullif(sqrt(rate * (1 - rate) / customers), 0) AS z_score
FROM (SELECT *, sum(victims) OVER () / sum(customers) OVER () AS rate FROM payees)
