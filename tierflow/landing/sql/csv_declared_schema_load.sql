-- Partner payments under their declared types.
-- uses: csv_records
SELECT n[1]::BIGINT AS id, n[2]::BIGINT AS customer_id, n[3]::DOUBLE AS amount, n[4] AS event_date,
    n[5]::DOUBLE AS oldBalanceOrig, n[6]::DOUBLE AS newBalanceOrig,
    n[7]::DOUBLE AS oldBalanceDest, n[8]::DOUBLE AS newBalanceDest,
    list_count(n) < list_count(f[:8]) AS malformed, landed_on AS ingestion_date
FROM (
    SELECT *, list_transform(f[:8], lambda text, position: CASE
        WHEN position = 4 THEN text
        WHEN regexp_full_match(text, '[+-]?\d+') THEN text
        WHEN position > 2 AND regexp_full_match(text, '[+-]?(\d+\.\d*|\.\d+)') THEN text
    END) AS n
    FROM csv_records
    WHERE feed = 'partner_transactions'
)
