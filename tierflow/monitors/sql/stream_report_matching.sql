-- The pairs of a payment and a report that follows it within a week.
-- uses: clean_payments, clean_reports
SELECT id, customer_id, amount, event_date, report_date, is_fraud,
    date_diff('second', event_date, report_date) AS delay_seconds
FROM clean_payments JOIN clean_reports USING (id)
WHERE delay_seconds BETWEEN 0 AND 604800
