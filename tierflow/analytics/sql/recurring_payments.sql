-- Series of equal charges whose days keep a rhythm.
-- uses: bookings
WITH days AS (
    SELECT DISTINCT source, accountOrig, accountDest, amount_cents, event_date::DATE AS day
    FROM bookings
    WHERE event_date IS NOT NULL AND amount_cents > 0
),
gaps AS (
    SELECT *, day - lag(day) OVER (
        PARTITION BY source, accountOrig, accountDest, amount_cents ORDER BY day
    ) AS gap
    FROM days
),
periods AS (
    SELECT *, (quantile_disc(gap, 0.5) OVER (
        PARTITION BY source, accountOrig, accountDest, amount_cents
    ))::INT AS period_days
    FROM gaps
)
SELECT source, accountOrig, accountDest, amount_cents, period_days, count(*) AS payment_days,
    min(day) AS first_day, max(day) AS last_day, max(day) + period_days AS next_due
FROM periods
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 3 AND 3 * count_if(7 * abs(gap - period_days) <= period_days) >= 2 * count(gap)
