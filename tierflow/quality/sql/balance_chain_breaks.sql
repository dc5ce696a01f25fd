-- The postings that don't start where the one before ended.
-- uses: account_postings
SELECT * EXCLUDE (new_balance), lag(id) OVER chain AS previous_id,
    lag(new_balance) OVER chain AS previous_balance
FROM account_postings
WINDOW chain AS (PARTITION BY account ORDER BY event_date, id, side DESC, old_balance, new_balance)
QUALIFY abs(old_balance - previous_balance) > 0.005
