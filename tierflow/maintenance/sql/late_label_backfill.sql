-- Each clean payment with its latest verdict.
-- uses: clean_payments, clean_reports
WITH latest AS (
    SELECT * FROM clean_reports
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY first_day DESC, report_date DESC NULLS LAST, is_fraud DESC
    ) = 1
)
SELECT id, amount, event_date, is_fraud, report_date,
    (latest.first_day > p.first_day) IS TRUE AS backfilled
FROM clean_payments AS p LEFT JOIN latest USING (id)
