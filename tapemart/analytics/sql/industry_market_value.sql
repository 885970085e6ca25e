WITH month_ends AS (
    SELECT DISTINCT ON (dm_s_symb, month_start) *, date_trunc('month', dm_date)::DATE AS month_start
    FROM daily_bars
    WHERE dm_close > 0
    ORDER BY dm_date DESC
)
SELECT month_start, industry, count(*) AS securities, count(DISTINCT company_id) AS companies,
    sum(dm_close * shares_outstanding) AS market_value,
    market_value / nullif(sum(market_value) OVER (PARTITION BY month_start), 0) AS share
FROM month_ends JOIN issuers_by_day USING (dm_s_symb, dm_date)
GROUP BY month_start, industry
