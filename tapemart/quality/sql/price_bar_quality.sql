WITH bars AS (
    SELECT *, count(DISTINCT row(dm_close, dm_high, dm_low, dm_vol)) OVER (PARTITION BY dm_s_symb, dm_date) AS variants
    FROM finite_bars
)
SELECT dm_s_symb,
    count(*) AS bars,
    count(*) FILTER (dm_date IS NULL) AS undated,
    count(DISTINCT dm_date) AS trading_days,
    count(DISTINCT dm_date) FILTER (variants > 1) AS conflicting_days,
    count(*) FILTER (dm_close IS NULL OR dm_high IS NULL OR dm_low IS NULL OR dm_vol IS NULL) AS incomplete,
    count(*) FILTER (least(dm_close, dm_high, dm_low) <= 0) AS nonpositive,
    count(*) FILTER (dm_high < dm_low) AS inverted,
    count(*) FILTER (dm_close NOT BETWEEN dm_low AND dm_high) AS close_outside
FROM bars
GROUP BY dm_s_symb
