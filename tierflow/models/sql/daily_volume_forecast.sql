-- Next week's counts from a constant per weekday and one slope.
-- uses: timed_payments
WITH paid AS (
    SELECT countryOrig, event_date::DATE - DATE '1970-01-01' AS day, count(*) AS payments
    FROM timed_payments
    GROUP BY ALL
),
grid AS (
    SELECT countryOrig, unnest((SELECT generate_series(min(day), max(day)) FROM paid)) AS day
    FROM paid
    GROUP BY countryOrig
),
weekdays AS (
    SELECT countryOrig, max(day) + 7 AS next_day, avg(day) AS mean_day, avg(y) AS mean_y,
        regr_sxy(y, day) AS sxy, regr_sxx(y, day) AS sxx, count(*) AS days
    FROM (SELECT *, coalesce(payments, 0) AS y FROM grid LEFT JOIN paid USING (countryOrig, day))
    GROUP BY countryOrig, day % 7
)
SELECT countryOrig, DATE '1970-01-01' + next_day::INT AS forecast_day,
    round(greatest(0, mean_y + (next_day - mean_day) * sum(sxy) OVER c / sum(sxx) OVER c), 6)
        AS forecast
FROM weekdays
WINDOW c AS (PARTITION BY countryOrig)
QUALIFY sum(days) OVER c >= 14
