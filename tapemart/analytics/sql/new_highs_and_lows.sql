WITH records AS (
    SELECT dm_s_symb, dm_date, dm_high > max(dm_high) OVER past AS is_high, dm_low < min(dm_low) OVER past AS is_low
    FROM daily_bars
    WINDOW past AS (PARTITION BY dm_s_symb ORDER BY dm_date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING)
)
SELECT exchange_id, dm_date, count(*) AS symbols,
    count(*) FILTER (is_high) AS new_highs, count(*) FILTER (is_low) AS new_lows
FROM records JOIN listed_bars USING (dm_s_symb, dm_date)
GROUP BY ALL
