-- One row per landed customer record, with the risk tier where its file has one.
-- uses: csv_records
SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS full_name, f[3] AS email, f[4] AS address,
    f[5] AS country, try_cast(f[6] AS INT) AS age_group, try_cast(f[7] AS DOUBLE) AS credit,
    f[8] AS status, f[9] AS creation_date, f[10] AS last_activity_date,
    if(len(names) > 10, f[11], NULL) AS risk_tier, landed_on AS ingestion_date
FROM csv_records
WHERE feed = 'customers'
