-- The payments whose balance changes don't match their amount.
-- uses: clean_payments
SELECT id, amount, newBalanceOrig - oldBalanceOrig AS diffOrig,
    newBalanceDest - oldBalanceDest AS diffDest, abs(diffOrig + amount) > 0.005 AS orig_mismatch,
    abs(diffDest - amount) > 0.005 AND (oldBalanceDest <> 0 OR newBalanceDest <> 0) AS dest_mismatch
FROM clean_payments
WHERE orig_mismatch OR dest_mismatch
