-- The clean payments, and whether any report calls them fraud.
-- uses: clean_payments, clean_reports
SELECT *, id IN (SELECT id FROM clean_reports WHERE is_fraud <> 0) AS fraud FROM clean_payments
