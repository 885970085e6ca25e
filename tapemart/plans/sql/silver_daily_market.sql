WITH dated AS (
    SELECT low_365 AS fifty_two_week_low, high_365 AS fifty_two_week_high, bar.*,
        (
            SELECT min(past.dm_date) FROM daily_bars AS past
            WHERE past.dm_s_symb = bar.dm_s_symb AND past.dm_low = low_365
                AND past.dm_date BETWEEN bar.dm_date - INTERVAL 1 YEAR AND bar.dm_date
        ) AS fifty_two_week_low_date,
        (
            SELECT min(past.dm_date) FROM daily_bars AS past
            WHERE past.dm_s_symb = bar.dm_s_symb AND past.dm_high = high_365
                AND past.dm_date BETWEEN bar.dm_date - INTERVAL 1 YEAR AND bar.dm_date
        ) AS fifty_two_week_high_date
    FROM daily_bars AS bar JOIN rolling_extremes USING (dm_s_symb, dm_date)
)
SELECT * FROM dated WHERE fifty_two_week_low_date IS NOT NULL AND fifty_two_week_high_date IS NOT NULL
