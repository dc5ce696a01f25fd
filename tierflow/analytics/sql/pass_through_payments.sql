-- Money that leaves an account, nearly whole, within an hour of entering it.
-- uses: timed_payments
WITH moves AS (SELECT *, round(amount * 100)::BIGINT AS cents FROM timed_payments WHERE amount > 0)
SELECT got.accountDest AS account, got.id AS in_id, paid.id AS out_id, got.amount AS in_amount,
    paid.amount AS out_amount, date_diff('second', got.event_date, paid.event_date) AS gap_seconds
FROM moves AS got JOIN moves AS paid ON paid.accountOrig = got.accountDest AND paid.id <> got.id
WHERE gap_seconds BETWEEN 1 AND 3600 AND paid.cents * 10 BETWEEN got.cents * 9 AND got.cents * 10
