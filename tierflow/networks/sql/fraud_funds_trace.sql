-- The accounts that fraudulent money could have reached.
-- uses: account_transfers
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT * FROM account_transfers WHERE amount > 0 AND event_date IS NOT NULL
),
tainted AS (
    SELECT * FROM moves WHERE fraud
    UNION
    SELECT moves.*
    FROM tainted JOIN moves ON moves.accountOrig = tainted.accountDest
    WHERE date_diff('second', tainted.event_date, moves.event_date) BETWEEN 1 AND 86400
)
SELECT accountDest AS account, min(event_date) AS reached_at, count(*) AS tainted_transfers,
    bool_or(fraud) AS direct
FROM tainted
GROUP BY accountDest
