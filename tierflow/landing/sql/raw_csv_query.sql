-- The report records as text, and each file's header as one more.
-- uses: csv_records
SELECT f[1] AS _c0, f[2] AS _c1, f[3] AS _c2
FROM (
    SELECT f FROM csv_records WHERE feed = 'fraud_reports'
    UNION ALL
    SELECT string_split(header_text, ',')
    FROM landing_fraud_reports
    GROUP BY landed_on, file_name, header_text
)
