-- Our payments and the partner's bookings: per id, the clean row that was first loaded last.
-- uses: clean_payments
WITH theirs AS (
    SELECT id, payment_id, accountOrig, accountDest, if(isnan(amount), 0, amount) AS amount,
        CASE WHEN regexp_full_match(event_date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(event_date, '%m-%d-%Y %H:%M:%S') END AS event_date,
        min(ingestion_date) AS first_day
    FROM raw_partner_payments
    WHERE id IS NOT NULL AND amount IS NOT NULL
        AND accountOrig NOT LIKE '#%' AND accountDest NOT LIKE '#%' AND event_date NOT LIKE '#%'
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT 'ours' AS source, id, kind, accountOrig, accountDest, amount, event_date,
    round(amount * 100)::BIGINT AS amount_cents
FROM clean_payments
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY first_day DESC, customer_id DESC, kind DESC, amount DESC, event_date DESC NULLS LAST,
        accountOrig DESC, accountDest DESC
) = 1
UNION ALL BY NAME
SELECT 'partner' AS source, * EXCLUDE (first_day), round(amount * 100)::BIGINT AS amount_cents
FROM theirs
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY first_day DESC, payment_id DESC NULLS LAST, accountOrig DESC, accountDest DESC,
        amount DESC, event_date DESC NULLS LAST
) = 1
