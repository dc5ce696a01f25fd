-- Clean partner payments as text, with their balance changes.
-- uses: csv_records
SELECT DISTINCT * REPLACE (try_strptime(event_date, '%m-%d-%Y %H:%M:%S') AS event_date),
    try_cast(newBalanceOrig AS DOUBLE) - try_cast(oldBalanceOrig AS DOUBLE) AS diffOrig,
    try_cast(newBalanceDest AS DOUBLE) - try_cast(oldBalanceDest AS DOUBLE) AS diffDest
FROM (
    SELECT f[1] AS id, f[2] AS customer_id, f[3] AS amount, f[4] AS event_date,
        f[5] AS oldBalanceOrig, f[6] AS newBalanceOrig,
        f[7] AS oldBalanceDest, f[8] AS newBalanceDest
    FROM csv_records
    WHERE feed = 'partner_transactions'
)
WHERE NOT starts_with(COLUMNS(*)::VARCHAR, '#')
