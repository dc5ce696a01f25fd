-- The customers that chains of shared emails and addresses link.
-- uses: silver_customers
WITH RECURSIVE details AS (
    SELECT id, kind,
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS detail
    FROM silver_customers UNPIVOT (value FOR kind IN (email, address))
),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM details AS x JOIN details AS y USING (kind, detail)
    WHERE detail <> ''
),
reach (id, other) AS (
    SELECT id, id FROM silver_customers
    UNION
    SELECT b, other FROM reach JOIN links ON a = id WHERE other < b
)
SELECT id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reach
GROUP BY id
