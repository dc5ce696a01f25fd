-- Every version of each customer, with its period of validity.
-- uses: customer_copies
WITH daily AS (
    SELECT *, row(full_name, email, address, country, age_group, credit, status, creation_date,
        last_activity_date) AS details
    FROM customer_copies
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_date ORDER BY last_activity_date DESC, details DESC
    ) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY ingestion_date)
)
SELECT * EXCLUDE (ingestion_date, details), ingestion_date AS valid_from,
    lead(ingestion_date) OVER (PARTITION BY id ORDER BY ingestion_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
