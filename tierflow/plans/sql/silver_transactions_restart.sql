-- Each clean payment with the reports known to the run that brought it.
-- uses: clean_payments, clean_reports
SELECT p.* EXCLUDE (first_day), r.is_fraud, r.report_date,
    newBalanceOrig - oldBalanceOrig AS diffOrig, newBalanceDest - oldBalanceDest AS diffDest
FROM clean_payments AS p
LEFT JOIN clean_reports AS r
    ON r.id = p.id AND (p.first_day > DATE '2023-12-31' OR r.first_day <= DATE '2023-12-31')
