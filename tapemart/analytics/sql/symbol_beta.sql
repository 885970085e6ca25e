WITH returns AS (
    SELECT dm_s_symb, daily_return AS own, avg(daily_return) OVER (PARTITION BY dm_date) AS market
    FROM daily_returns
    WHERE daily_return IS NOT NULL
)
SELECT dm_s_symb, count(*) AS observations,
    avg(own) - covar_pop(own, market) / var_pop(market) * avg(market) AS alpha,
    covar_pop(own, market) / var_pop(market) AS beta,
    CASE WHEN min(own) < max(own) THEN corr(own, market) ^ 2 END AS r_squared
FROM returns
GROUP BY dm_s_symb
HAVING count(*) >= 30 AND min(market) < max(market)
