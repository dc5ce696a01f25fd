-- Each account's latest posting.
-- uses: account_postings
SELECT account, new_balance AS balance, event_date AS last_event, id AS last_id
FROM account_postings
QUALIFY row_number() OVER (
    PARTITION BY account ORDER BY event_date DESC, id DESC, side, new_balance DESC
) = 1
