WITH closes AS (
    SELECT dm_s_symb, dm_date, dm_close, lag(dm_close) OVER (PARTITION BY dm_s_symb ORDER BY dm_date) AS previous_close,
        (dm_close - previous_close) / previous_close AS daily_return
    FROM daily_bars
    WHERE dm_close > 0
)
SELECT *,
    CASE WHEN count(daily_return) OVER month = 20 THEN stddev_samp(daily_return) OVER month END AS volatility,
    (max(dm_close) OVER frame - dm_close) / max(dm_close) OVER frame AS drawdown
FROM closes
WINDOW month AS (PARTITION BY dm_s_symb ORDER BY dm_date ROWS 19 PRECEDING),
    frame AS (PARTITION BY dm_s_symb ORDER BY dm_date ROWS 364 PRECEDING)
