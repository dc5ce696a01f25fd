-- Each payment with the customer version that was valid on its day.
-- uses: clean_payments, customer_history
SELECT p.id, customer_id, event_date, amount, valid_from, country, credit, status
FROM clean_payments AS p
ASOF LEFT JOIN customer_history AS h ON h.id = customer_id AND event_date::DATE >= valid_from
