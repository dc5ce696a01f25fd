-- Usable customer rows in their clean form.
SELECT *
FROM (
    SELECT * REPLACE (
        if(isnan(credit), 0, credit) AS credit,
        try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
        try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS last_activity_date
    )
    FROM raw_customers
)
WHERE NOT starts_with(COLUMNS(*)::VARCHAR, '#')
