WITH rebuilt AS (
    WITH daily_market AS (SELECT * FROM all_landed_bars) SELECT * FROM $silver_daily_market
), differing AS (
    SELECT * FROM rebuilt EXCEPT SELECT * FROM silver_daily_market
)
SELECT 'insert' AS change, * FROM differing ANTI JOIN silver_daily_market USING (dm_s_symb, dm_date)
UNION ALL
SELECT 'update', * FROM differing SEMI JOIN silver_daily_market USING (dm_s_symb, dm_date)
UNION ALL
SELECT 'delete', * FROM silver_daily_market ANTI JOIN rebuilt USING (dm_s_symb, dm_date)
