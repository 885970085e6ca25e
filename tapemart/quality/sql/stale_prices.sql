WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dm_s_symb ORDER BY dm_date)
        - row_number() OVER (PARTITION BY dm_s_symb, dm_close ORDER BY dm_date) AS run
    FROM daily_bars
    WHERE dm_close IS NOT NULL
)
SELECT dm_s_symb, min(dm_date) AS first_date, max(dm_date) AS last_date, dm_close, count(*) AS bars
FROM numbered
GROUP BY dm_s_symb, dm_close, run
HAVING count(*) >= 5
