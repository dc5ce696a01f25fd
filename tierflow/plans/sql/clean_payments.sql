-- The distinct clean payments, with the day on which each was first loaded.
-- uses: payment_copies
SELECT * EXCLUDE (ingestion_date), min(ingestion_date) AS first_day FROM payment_copies GROUP BY ALL
