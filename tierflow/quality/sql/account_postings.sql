-- The distinct changes to known balances.
-- uses: timed_payments
SELECT accountOrig AS account, id, 'orig' AS side, event_date, oldBalanceOrig AS old_balance,
    newBalanceOrig AS new_balance
FROM timed_payments
UNION
SELECT accountDest, id, 'dest', event_date, oldBalanceDest, newBalanceDest
FROM timed_payments
WHERE oldBalanceDest <> 0 OR newBalanceDest <> 0
