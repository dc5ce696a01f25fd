-- Counts per bronze column.
-- uses: bronze_cells
SELECT table_name, name AS column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (value LIKE '#%') AS marker_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value = 'NaN' AND NOT is_text) AS nan_rows,
    count(DISTINCT if(value = '-0.0' AND NOT is_text, '0.0', value)) AS distinct_values,
    (max(length(value)) FILTER (is_text))::INT AS max_length
FROM (SELECT table_name, unnest(cells, recursive := true) FROM bronze_cells)
GROUP BY ALL
