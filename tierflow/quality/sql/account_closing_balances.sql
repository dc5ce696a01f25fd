-- Each account's last posting of each day.
-- uses: account_postings
SELECT account, event_date::DATE AS event_day,
    first(new_balance ORDER BY event_date DESC, id DESC, side, new_balance DESC) AS closing_balance,
    lead(event_day) OVER (PARTITION BY account ORDER BY event_day) AS valid_to
FROM account_postings
GROUP BY account, event_day
