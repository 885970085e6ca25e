WITH frames AS (
    SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY dm_s_symb ORDER BY dm_date DESC) <= 365
)
SELECT dm_s_symb, max(dm_date) AS last_date, first(dm_close ORDER BY dm_date DESC) AS last_close,
    count(*) AS frame_bars,
    min(dm_low) AS frame_low, first(dm_date ORDER BY dm_low, dm_date) FILTER (dm_low IS NOT NULL) AS low_date,
    max(dm_high) AS frame_high, first(dm_date ORDER BY dm_high DESC, dm_date) FILTER (dm_high IS NOT NULL) AS high_date
FROM frames
GROUP BY dm_s_symb
