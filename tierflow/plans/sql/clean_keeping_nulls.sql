-- Customer versions under the lenient rules.
SELECT DISTINCT coalesce(id, 0) AS id, full_name, email, address, country,
    coalesce(age_group, 0) AS age_group, if(isnan(credit), 0, coalesce(credit, 0)) AS credit,
    status, try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
    try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS last_activity_date
FROM raw_customers
WHERE country IS NOT NULL AND starts_with(COLUMNS(*)::VARCHAR, '#') IS NOT TRUE
