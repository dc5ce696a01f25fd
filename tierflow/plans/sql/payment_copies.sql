-- Usable payments in their clean form. The marker test also drops nulls.
SELECT * REPLACE (
    try_strptime(event_date, '%m-%d-%Y %H:%M:%S') AS event_date,
    if(isnan(amount), 0, amount) AS amount,
    if(isnan(oldBalanceOrig), 0, oldBalanceOrig) AS oldBalanceOrig,
    if(isnan(newBalanceOrig), 0, newBalanceOrig) AS newBalanceOrig,
    if(isnan(oldBalanceDest), 0, oldBalanceDest) AS oldBalanceDest,
    if(isnan(newBalanceDest), 0, newBalanceDest) AS newBalanceDest
)
FROM raw_transactions
WHERE NOT starts_with(COLUMNS(*)::VARCHAR, '#')
