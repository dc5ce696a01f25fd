-- Each key of the landed payments, with its type and how often it is filled.
-- uses: json_lines
WITH entries AS (
    SELECT key, nullif(json_type(j -> key), 'NULL') AS kind
    FROM (SELECT j, unnest(json_keys(j)) AS key FROM json_lines)
    UNION ALL
    SELECT '_corrupt_record', 'VARCHAR' FROM json_lines WHERE j IS NULL
)
SELECT key AS field_name, translate(key, ' ()', '_') AS column_name,
    CASE
        WHEN bool_and(kind LIKE '%BIGINT') THEN 'bigint'
        WHEN bool_and(kind LIKE '%BIGINT' OR kind = 'DOUBLE') THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS data_type,
    count(kind) AS filled_rows
FROM entries
GROUP BY key
