-- The accounts that chains of fraudulent transfers link.
-- uses: account_transfers
WITH RECURSIVE frauds AS (
    SELECT accountOrig AS a, accountDest AS b FROM account_transfers WHERE fraud
),
links AS (SELECT a, b FROM frauds UNION SELECT b, a FROM frauds),
reach (account, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reach JOIN links ON a = account WHERE other < b
),
members AS (
    SELECT account, min(other) AS ring, (SELECT count(*) FROM frauds WHERE a = account) AS sent
    FROM reach
    GROUP BY account
)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts,
    (sum(sent) OVER (PARTITION BY ring))::BIGINT AS ring_transfers
FROM members
