-- Each payment's squared Mahalanobis distance within its kind.
-- uses: clean_payments
WITH points AS (
    SELECT id, kind, amount, ln(1 + abs(amount)) AS x, ln(1 + abs(oldBalanceOrig)) AS y
    FROM clean_payments
),
standardised AS (
    SELECT *, (x - avg(x) OVER k) / stddev_pop(x) OVER k AS u,
        (y - avg(y) OVER k) / stddev_pop(y) OVER k AS v, corr(x, y) OVER k AS r,
        count(*) OVER k >= 30
            AND var_pop(x) OVER k * var_pop(y) OVER k - (covar_pop(x, y) OVER k) ^ 2 >= 1e-9 AS fits
    FROM points
    WINDOW k AS (PARTITION BY kind)
)
SELECT id, kind, amount, if(fits, (u * u - 2 * r * u * v + v * v) / (1 - r * r), NULL) AS score,
    (score > 13.8) IS TRUE AS unusual
FROM standardised
