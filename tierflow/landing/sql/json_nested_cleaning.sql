-- Clean landed payments with their device and tags.
-- uses: landed_transactions
SELECT DISTINCT * EXCLUDE (_corrupt_record, ingestion_date, j)
    REPLACE (try_strptime(event_date, '%m-%d-%Y %H:%M:%S') AS event_date),
    j ->> '$.device.channel' AS device_channel,
    (j ->> '$.device.trusted')::BOOLEAN AS device_trusted,
    (j -> 'tags')::VARCHAR[] AS tags
FROM landed_transactions
WHERE NOT starts_with(COLUMNS(* EXCLUDE (_corrupt_record))::VARCHAR, '#')
