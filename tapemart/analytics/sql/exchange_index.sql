WITH days AS (
    SELECT exchange_id, dm_date, count(*) AS members,
        sum(dm_close * shares_outstanding) / sum(previous_close * shares_outstanding) AS growth
    FROM daily_returns JOIN listed_bars USING (dm_s_symb, dm_date, dm_close)
    WHERE previous_close IS NOT NULL AND shares_outstanding > 0
    GROUP BY ALL
), levels AS (
    SELECT *, 100 * product(growth) OVER (PARTITION BY exchange_id ORDER BY dm_date) AS index_level FROM days
)
SELECT *,
    (
        SELECT arg_max(past.index_level, past.dm_date) FROM levels AS past
        WHERE past.exchange_id = levels.exchange_id AND past.dm_date <= levels.dm_date - 364
    ) AS level_52_weeks_ago
FROM levels
