-- The text of all landed CSV files, with each feed's delimiter.
SELECT 'countries' AS feed, ',' AS delimiter, * FROM landing_countries
UNION ALL SELECT 'customers', ',', * FROM landing_customers
UNION ALL SELECT 'fraud_reports', ',', * FROM landing_fraud_reports
UNION ALL SELECT 'partner_transactions', ';', * FROM landing_partner_transactions
UNION ALL SELECT 'indicators', ',', * FROM landing_indicators
