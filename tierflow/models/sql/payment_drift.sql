-- The population stability index of the last seven load days, per feature.
-- uses: clean_payments
WITH cells AS (
    SELECT first_day > (SELECT max(ingestion_date) - 7 FROM raw_transactions) AS recent,
        unnest(['amount', 'hour', 'kind', 'countryOrig', 'countryDest']) AS feature,
        unnest([
            floor(log2(1 + abs(amount)))::VARCHAR, hour(event_date)::VARCHAR,
            kind, countryOrig, countryDest
        ]) AS bin
    FROM clean_payments
),
counts AS (
    SELECT feature, count(*) FILTER (NOT recent) + 0.5 AS old, count(*) FILTER (recent) + 0.5 AS new
    FROM cells
    GROUP BY feature, bin
),
shares AS (
    SELECT feature, old / sum(old) OVER f AS p, new / sum(new) OVER f AS q
    FROM counts
    WINDOW f AS (PARTITION BY feature)
)
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY feature
