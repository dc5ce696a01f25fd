-- Lines, customers and money per kind among the valid payment lines.
-- uses: bronze_transactions
SELECT kind, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    sum(amount) AS amount_sum
FROM bronze_transactions
WHERE _corrupt_record IS NULL
GROUP BY kind
