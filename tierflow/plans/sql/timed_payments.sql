-- The clean payments whose time is known.
-- uses: clean_payments
SELECT * FROM clean_payments WHERE event_date IS NOT NULL
