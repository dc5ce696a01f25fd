-- Consecutive payments that imply more than 900 km/h.
-- uses: timed_payments, silver_countries
WITH places AS (
    SELECT alpha3_code AS countryOrig, radians(lat_avg) AS lat, radians(long_avg) AS lon
    FROM silver_countries
    QUALIFY id = min(id) OVER (PARTITION BY alpha3_code)
),
legs AS (
    SELECT *, lag(stop) OVER (PARTITION BY customer_id ORDER BY event_date, id, countryOrig) AS p
    FROM (FROM timed_payments JOIN places USING (countryOrig)) AS stop
)
SELECT customer_id, p.id AS previous_id, id, p.countryOrig AS previous_country, countryOrig,
    date_diff('second', p.event_date, event_date) AS gap_seconds,
    2 * 6371 * asin(least(1, sqrt(
        sin((lat - p.lat) / 2) ^ 2 + cos(lat) * cos(p.lat) * sin((lon - p.lon) / 2) ^ 2
    ))) AS distance_km
FROM legs
WHERE p.countryOrig <> countryOrig AND distance_km > gap_seconds / 4
