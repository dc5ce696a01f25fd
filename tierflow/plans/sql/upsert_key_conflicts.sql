-- The customers with several versions in one load.
-- uses: customer_copies
SELECT ingestion_date, id, count(*) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT full_name) > 1, 'full_name', NULL),
        if(count(DISTINCT email) > 1, 'email', NULL),
        if(count(DISTINCT address) > 1, 'address', NULL),
        if(count(DISTINCT country) > 1, 'country', NULL),
        if(count(DISTINCT age_group) > 1, 'age_group', NULL),
        if(count(DISTINCT credit) > 1, 'credit', NULL),
        if(count(DISTINCT status) > 1, 'status', NULL),
        if(count(DISTINCT creation_date) > 1, 'creation_date', NULL),
        if(count(DISTINCT last_activity_date) > 1, 'last_activity_date', NULL)
    ) AS differing_columns,
    count(*) FILTER (place = 1) = 1 AS resolvable
FROM (
    SELECT *,
        rank() OVER (PARTITION BY ingestion_date, id ORDER BY last_activity_date DESC) AS place
    FROM (SELECT DISTINCT * FROM customer_copies)
)
GROUP BY ingestion_date, id
HAVING count(*) > 1
