-- Charges at most ten minutes after one with the same accounts and amount.
-- uses: bookings
WITH gaps AS (
    SELECT *, date_diff('second', lag(event_date) OVER series, event_date) AS gap_seconds
    FROM bookings
    WHERE event_date IS NOT NULL AND amount_cents > 0
    WINDOW series AS (PARTITION BY source, accountOrig, accountDest, amount_cents ORDER BY event_date, id)
),
chains AS (
    SELECT *, last(if(gap_seconds <= 600, NULL, id) IGNORE NULLS) OVER series AS original_id
    FROM gaps
    WINDOW series AS (PARTITION BY source, accountOrig, accountDest, amount_cents ORDER BY event_date, id)
)
SELECT source, id, accountOrig, accountDest, amount, event_date, gap_seconds, original_id,
    row_number() OVER (PARTITION BY source, original_id ORDER BY event_date, id) AS repeat_no
FROM chains
WHERE gap_seconds <= 600
