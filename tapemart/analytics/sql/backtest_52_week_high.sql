WITH month_ends AS (
    SELECT *, date_trunc('month', dm_date)::DATE AS month_start FROM market_52_week_calendar
    WHERE dm_close > 0
    QUALIFY dm_date = max(dm_date) OVER (PARTITION BY dm_s_symb, month_start)
), held AS (
    SELECT bar.month_start, later.dm_close / bar.dm_close AS ratio,
        row_number() OVER (
            PARTITION BY bar.month_start ORDER BY bar.dm_close / bar.fifty_two_week_high, bar.dm_s_symb
        ) - 1 AS position,
        count(*) OVER (PARTITION BY bar.month_start) AS total
    FROM month_ends AS bar
    JOIN keyed_securities ON symbol = bar.dm_s_symb AND bar.dm_date BETWEEN effective_timestamp AND end_timestamp
    LEFT JOIN month_ends AS later
        ON later.dm_s_symb = bar.dm_s_symb AND later.month_start = bar.month_start + INTERVAL 1 MONTH
    WHERE bar.fifty_two_week_high > 0 AND status = 'Active' AND bar.month_start < (SELECT max(month_start) FROM month_ends)
), months AS (
    SELECT month_start, 1 + 10 * position // total AS portfolio, count(*) AS holdings,
        count(*) - count(ratio) AS unpriced, avg(coalesce(ratio, 1)) AS growth
    FROM held GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY portfolio ORDER BY month_start) AS index_level FROM months
