-- What each load does to the customer dimension.
-- uses: customer_copies
WITH news AS (
    SELECT * EXCLUDE (ingestion_date), min(ingestion_date) AS day FROM customer_copies GROUP BY ALL
),
effects AS (
    SELECT ingestion_date, id,
        CASE
            WHEN ingestion_date = min(day) THEN 'inserted'
            WHEN bool_or(ingestion_date = day) THEN 'updated'
            ELSE 'ignored'
        END AS effect
    FROM customer_copies JOIN news USING (id)
    GROUP BY ingestion_date, id
),
days AS (
    SELECT ingestion_date, count(*) FILTER (effect = 'inserted') AS inserted,
        count(*) FILTER (effect = 'updated') AS updated,
        count(*) FILTER (effect = 'ignored') AS ignored
    FROM (SELECT DISTINCT ingestion_date FROM raw_customers)
    LEFT JOIN effects USING (ingestion_date)
    GROUP BY ingestion_date
)
SELECT *, (sum(inserted) OVER (ORDER BY ingestion_date))::BIGINT AS table_rows FROM days
