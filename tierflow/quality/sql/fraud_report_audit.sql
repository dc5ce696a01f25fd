-- The reported ids whose reports disagree, match nothing or came late.
-- uses: clean_payments, clean_reports
SELECT id, count(*) AS report_count, count(DISTINCT is_fraud = 0) = 2 AS conflicting,
    bool_or(first_paid IS NULL) AS unmatched, bool_or(first_day > first_paid) IS TRUE AS late
FROM clean_reports
LEFT JOIN (SELECT id, min(first_day) AS first_paid FROM clean_payments GROUP BY id) USING (id)
GROUP BY id
HAVING conflicting OR unmatched OR late
