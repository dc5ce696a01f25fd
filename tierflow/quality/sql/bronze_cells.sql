-- Every bronze row as a list of cells, each with its column's name and type.
WITH objects (table_name, ingestion_date, j) AS (
    SELECT 'raw_transactions', ingestion_date, to_json(r) FROM raw_transactions AS r
    UNION ALL SELECT 'raw_fraud_reports', ingestion_date, to_json(r) FROM raw_fraud_reports AS r
    UNION ALL SELECT 'raw_customers', ingestion_date, to_json(r) FROM raw_customers AS r
    UNION ALL SELECT 'raw_countries', ingestion_date, to_json(r) FROM raw_countries AS r
)
SELECT table_name, ingestion_date,
    list_transform(json_keys(j), lambda name: {
        'name': name,
        'value': j ->> name,
        'is_text': json_type(j -> name) = 'VARCHAR' AND name <> 'ingestion_date'
    }) AS cells
FROM objects
