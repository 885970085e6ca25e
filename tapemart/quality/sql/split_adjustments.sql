WITH paired AS (
    SELECT dm_s_symb, dm_date, landed.dm_close / resent.dm_close AS ratio,
        landed.dm_close >= 1.25 * resent.dm_close OR resent.dm_close >= 1.25 * landed.dm_close AS rescaled
    FROM daily_bars AS landed JOIN delivered_daily_bars AS resent USING (dm_s_symb, dm_date)
    WHERE landed.dm_close > 0 AND resent.dm_close > 0
), factors AS (
    SELECT dm_s_symb, median(ratio) AS factor FROM paired WHERE rescaled GROUP BY dm_s_symb
), spans AS (
    SELECT dm_s_symb, count(*) AS bars, min(dm_date) AS first_date, max(dm_date) AS last_date, factor
    FROM paired JOIN factors USING (dm_s_symb)
    WHERE rescaled AND abs(ratio - factor) <= 0.05 * factor
    GROUP BY dm_s_symb, factor
)
SELECT * FROM spans
WHERE bars >= 5
    AND 2 * bars > (
        SELECT count(*) FROM paired WHERE dm_s_symb = spans.dm_s_symb AND dm_date BETWEEN first_date AND last_date
    )
