-- Per customer, the version that was loaded last.
-- uses: customer_copies
SELECT * EXCLUDE (ingestion_date)
FROM customer_copies AS version
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingestion_date DESC, last_activity_date DESC, version DESC
) = 1
