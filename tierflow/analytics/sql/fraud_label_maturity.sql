-- Each day's known frauds, grossed up by the chain-ladder method.
-- uses: timed_payments, clean_reports
WITH reported AS (
    SELECT id, min(first_day) AS reported_on,
        (SELECT max(ingestion_date) FROM raw_fraud_reports) AS as_of
    FROM clean_reports
    WHERE is_fraud <> 0
    GROUP BY id
),
cases AS (
    SELECT event_date::DATE AS event_day, greatest(reported_on - event_day, 0) AS delay,
        greatest(as_of - event_day, 0) AS age
    FROM timed_payments JOIN reported USING (id)
),
steps AS (
    SELECT days, avg((delay < days)::INT) AS known_sooner
    FROM (SELECT DISTINCT delay AS days FROM cases) JOIN cases ON days BETWEEN delay AND age
    GROUP BY days
    HAVING known_sooner > 0
),
shares AS (
    SELECT event_day, count(*) AS known_frauds,
        coalesce((SELECT product(known_sooner) FROM steps WHERE days > age), 1) AS share_known
    FROM cases
    GROUP BY event_day, age
)
SELECT *, known_frauds / share_known AS expected_frauds FROM shares
