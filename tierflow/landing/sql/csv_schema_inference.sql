-- The narrowest type that fits each position of each feed.
-- uses: csv_headers, csv_records
WITH positions AS (
    SELECT DISTINCT feed, generate_subscripts(baseline, 1)::INT AS ordinal,
        unnest(baseline) AS column_name
    FROM csv_headers
),
cells AS (SELECT positions.*, f[ordinal] AS cell FROM positions LEFT JOIN csv_records USING (feed))
SELECT feed, ordinal, column_name,
    CASE
        WHEN count(cell) = 0 OR count(try_cast(cell AS DOUBLE)) < count(cell) THEN 'string'
        WHEN NOT bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'double'
        WHEN count(try_cast(cell AS INT)) < count(cell) THEN 'bigint'
        ELSE 'int'
    END AS data_type
FROM cells
GROUP BY feed, ordinal, column_name
