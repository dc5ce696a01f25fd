-- One row per landed indicator record.
-- uses: csv_records
SELECT f[1] AS MEASURE_CODE, f[2] AS MEASURE_LABEL, f[3] AS MEASURE_LINK,
    try_cast(f[4] AS INT) AS YEAR_CODE, f[5] AS YEAR_LABEL, f[6] AS COUNTRY_CODE,
    f[7] AS COUNTRY_LABEL, f[8] AS AGE_BAND_CODE, f[9] AS SEX_CODE, f[10] AS Shown_Value,
    f[11] AS Exact_Value, try_cast(f[12] AS DOUBLE) AS Low, try_cast(f[13] AS DOUBLE) AS High,
    f[14] AS Remarks, landed_on AS ingestion_date
FROM csv_records
WHERE feed = 'indicators'
