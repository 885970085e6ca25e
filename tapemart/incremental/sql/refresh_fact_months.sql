WITH rebuilt AS (
    WITH daily_market AS (SELECT * FROM all_landed_bars) SELECT * FROM $fact_market_history
), counted AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
    FROM (SELECT *, false AS is_new FROM fact_market_history UNION ALL SELECT *, true FROM rebuilt)
    GROUP BY ALL
)
SELECT date_trunc('month', sk_date_id)::DATE AS month_start, sum(copies_before)::BIGINT AS rows_before,
    sum(copies_after)::BIGINT AS rows_after, bool_or(copies_before <> copies_after) AS replaced
FROM counted
GROUP BY ALL
