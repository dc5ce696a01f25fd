-- The distinct clean reports, with the day on which each was first loaded.
SELECT id, is_fraud, try_strptime(report_date, '%m-%d-%Y %H:%M:%S') AS report_date,
    min(ingestion_date) AS first_day
FROM raw_fraud_reports
WHERE NOT starts_with(COLUMNS(*)::VARCHAR, '#')
GROUP BY ALL
