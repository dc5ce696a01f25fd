-- Per table and load day, the rows that each cleaning rule removes.
-- uses: bronze_cells
WITH judged AS (
    SELECT table_name, ingestion_date,
        list_transform(cells[:-2], lambda cell: CASE
            WHEN cell.name LIKE '%_date' THEN try_strptime(cell.value, '%m-%d-%Y %H:%M:%S')::VARCHAR
            WHEN NOT cell.is_text AND cell.value IN ('NaN', '-0.0') THEN '0.0'
            ELSE cell.value
        END) AS clean,
        CASE
            WHEN list_bool_or([cell.value LIKE '#%' FOR cell IN cells]) THEN 'marker'
            WHEN list_bool_or([cell.value IS NULL FOR cell IN cells]) THEN 'null'
            WHEN table_name = 'raw_customers' AND list_count(clean) < len(clean) THEN 'bad_date'
        END AS fault
    FROM bronze_cells
),
fates AS (
    SELECT *, coalesce(fault, if(row_number() OVER copies = 1, 'kept', 'duplicate')) AS fate
    FROM judged
    WINDOW copies AS (PARTITION BY table_name, fault, clean ORDER BY ingestion_date)
)
SELECT table_name, ingestion_date, count(*) AS rows_in,
    count(*) FILTER (fate = 'marker') AS marker_rows,
    count(*) FILTER (fate = 'null') AS null_rows,
    count(*) FILTER (fate = 'bad_date') AS bad_date_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates
GROUP BY ALL
