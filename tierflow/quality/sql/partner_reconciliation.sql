-- Our payments paired with the partner's bookings, by reference and then by details.
-- uses: bookings
WITH ours AS (SELECT *, event_date::DATE AS day FROM bookings WHERE source = 'ours'),
theirs AS (SELECT *, event_date::DATE AS day FROM bookings WHERE source = 'partner'),
by_reference AS (
    SELECT ours.id AS our_id, min(theirs.id) AS partner_id, 'reference' AS matched_by
    FROM ours JOIN theirs ON theirs.payment_id = ours.id
    GROUP BY ours.id
),
relevant AS (
    FROM ours
    WHERE kind IN ('transfer', 'direct_debit', 'standing_order')
        OR id IN (SELECT our_id FROM by_reference)
),
waiting AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, accountOrig, accountDest, amount_cents, day ORDER BY event_date, id
    ) AS turn
    FROM (
        FROM relevant WHERE id NOT IN (SELECT our_id FROM by_reference)
        UNION ALL FROM theirs WHERE payment_id IS NULL
    )
),
pairs AS (
    FROM by_reference
    UNION ALL
    SELECT o.id, t.id, 'details'
    FROM waiting AS o JOIN waiting AS t USING (accountOrig, accountDest, amount_cents, day, turn)
    WHERE o.source = 'ours' AND t.source = 'partner'
),
compared AS (
    SELECT o.id AS our_id, t.id AS partner_id, matched_by,
        CASE WHEN matched_by IS NOT NULL THEN nullif(concat_ws(',',
            if(o.accountOrig <> t.accountOrig, 'accountOrig', NULL),
            if(o.accountDest <> t.accountDest, 'accountDest', NULL),
            if(o.amount_cents <> t.amount_cents, 'amount', NULL),
            if(o.day IS DISTINCT FROM t.day, 'day', NULL)
        ), '') END AS differences,
        o.amount AS our_amount, t.amount AS partner_amount
    FROM relevant AS o LEFT JOIN pairs ON pairs.our_id = o.id
    FULL JOIN theirs AS t ON t.id = pairs.partner_id
)
SELECT our_id, partner_id,
    CASE WHEN partner_id IS NULL THEN 'ours_only' WHEN our_id IS NULL THEN 'partner_only'
        WHEN differences IS NULL THEN 'matched' ELSE 'differs' END AS status,
    matched_by, differences, our_amount, partner_amount
FROM compared
