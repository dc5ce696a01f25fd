-- Landed payments with the two keys that change type.
-- uses: landed_transactions
SELECT id, (j ->> 'fee (local)')::DOUBLE AS fee_local, j ->> 'terminal' AS terminal, ingestion_date
FROM landed_transactions
WHERE j IS NOT NULL
