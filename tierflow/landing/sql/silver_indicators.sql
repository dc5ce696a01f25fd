-- The indicators without tag rows and copies.
-- uses: bronze_indicators
SELECT DISTINCT * EXCLUDE (ingestion_date) REPLACE (
    coalesce(YEAR_CODE, 0) AS YEAR_CODE,
    if(isnan(Low), 0, coalesce(Low, 0)) AS Low,
    if(isnan(High), 0, coalesce(High, 0)) AS High
)
FROM bronze_indicators
WHERE starts_with(COLUMNS(*)::VARCHAR, '#') IS NOT TRUE
