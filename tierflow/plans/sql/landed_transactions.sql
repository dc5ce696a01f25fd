-- The payment keys of each landed line, beside the whole object.
-- uses: json_lines
SELECT (j ->> 'id')::BIGINT AS id, (j ->> 'customer_id')::BIGINT AS customer_id,
    j ->> 'kind' AS kind, (j ->> 'amount')::DOUBLE AS amount, j ->> 'event_date' AS event_date,
    j ->> 'accountOrig' AS accountOrig, j ->> 'accountDest' AS accountDest,
    j ->> 'countryOrig' AS countryOrig, j ->> 'countryDest' AS countryDest,
    (j ->> 'oldBalanceOrig')::DOUBLE AS oldBalanceOrig,
    (j ->> 'newBalanceOrig')::DOUBLE AS newBalanceOrig,
    (j ->> 'oldBalanceDest')::DOUBLE AS oldBalanceDest,
    (j ->> 'newBalanceDest')::DOUBLE AS newBalanceDest,
    j ->> 'memo' AS memo, if(j IS NULL, line_text, NULL) AS _corrupt_record,
    landed_on AS ingestion_date, j
FROM json_lines
