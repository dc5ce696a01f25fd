-- Each bronze payment row that cleaning removes.
-- uses: bronze_cells, payment_copies, clean_payments
WITH faults AS (
    SELECT cells[1].value::BIGINT AS id, ingestion_date,
        list_filter(cells, lambda cell: cell.value LIKE '#%')[1].name AS marked,
        list_filter(cells, lambda cell: cell.value IS NULL)[1].name AS empty
    FROM bronze_cells
    WHERE table_name = 'raw_transactions'
)
SELECT id, ingestion_date, if(marked IS NULL, 'null_value', 'marker') AS reason,
    coalesce(marked, empty) AS bad_column
FROM faults
WHERE bad_column IS NOT NULL
UNION ALL
SELECT id, ingestion_date, 'duplicate', NULL
FROM (FROM payment_copies EXCEPT ALL FROM clean_payments)
