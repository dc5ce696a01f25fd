-- Gold, after approved fixes have replaced unknown country codes.
-- uses: silver_transactions, silver_countries
WITH decided AS (
    FROM country_code_fixes
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY wrong_code ORDER BY decided_on DESC, approved, right_code DESC
    ) = 1
),
fixes AS (
    FROM decided WHERE approved AND wrong_code NOT IN (SELECT alpha3_code FROM silver_countries)
),
corrected AS (
    SELECT payment.* REPLACE (
            coalesce(origin.right_code, countryOrig) AS countryOrig,
            coalesce(destination.right_code, countryDest) AS countryDest
        ),
        coalesce(origin.right_code, destination.right_code) IS NOT NULL AS repaired
    FROM silver_transactions AS payment
    LEFT JOIN fixes AS origin ON origin.wrong_code = countryOrig
    LEFT JOIN fixes AS destination ON destination.wrong_code = countryDest
)
SELECT * EXCLUDE (repaired), repaired
FROM (
    WITH silver_transactions AS (FROM corrected)
    SELECT * FROM {{gold_transactions given silver_transactions}}
)
