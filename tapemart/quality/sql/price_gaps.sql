WITH steps AS (
    SELECT dm_s_symb, lag(dm_date) OVER (PARTITION BY dm_s_symb ORDER BY dm_date) AS last_before, dm_date AS first_after
    FROM daily_bars
), skipped AS (
    SELECT *, unnest(range(last_before + 1, first_after, INTERVAL 1 DAY)) AS day FROM steps
)
SELECT dm_s_symb, last_before, first_after, count(*) AS missing_weekdays
FROM skipped
WHERE isodow(day) <= 5
GROUP BY ALL
HAVING count(*) >= 3
