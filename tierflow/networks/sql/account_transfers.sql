-- The transfers between two different accounts.
-- uses: flagged_payments
SELECT *, row_number() OVER () AS n
FROM flagged_payments
WHERE kind = 'transfer' AND accountOrig <> accountDest
