WITH chosen AS (
    SELECT *, 1.0::DOUBLE AS applied_factor FROM delivered_daily_bars
    UNION ALL
    SELECT landed.*, if(dm_date < last_date, factor, 1)
    FROM (SELECT * FROM daily_bars ANTI JOIN delivered_daily_bars USING (dm_s_symb, dm_date)) AS landed
    LEFT JOIN split_adjustments USING (dm_s_symb)
), adjusted AS (
    SELECT dm_date, dm_s_symb, dm_close / applied_factor AS dm_close, dm_high / applied_factor AS dm_high,
        dm_low / applied_factor AS dm_low, dm_vol * applied_factor AS dm_vol, applied_factor
    FROM chosen
)
SELECT *, min(dm_low) OVER frame AS fifty_two_week_low, max(dm_high) OVER frame AS fifty_two_week_high
FROM adjusted
WINDOW frame AS (PARTITION BY dm_s_symb ORDER BY dm_date ROWS 364 PRECEDING)
