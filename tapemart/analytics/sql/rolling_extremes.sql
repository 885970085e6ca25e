SELECT dm_s_symb, dm_date,
    min(dm_low) OVER (series ROWS 19 PRECEDING) AS low_20, max(dm_high) OVER (series ROWS 19 PRECEDING) AS high_20,
    min(dm_low) OVER (series ROWS 64 PRECEDING) AS low_65, max(dm_high) OVER (series ROWS 64 PRECEDING) AS high_65,
    min(dm_low) OVER (series ROWS 364 PRECEDING) AS low_365, max(dm_high) OVER (series ROWS 364 PRECEDING) AS high_365
FROM daily_bars
WINDOW series AS (PARTITION BY dm_s_symb ORDER BY dm_date)
