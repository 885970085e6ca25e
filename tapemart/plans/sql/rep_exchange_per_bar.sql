SELECT exchange_id,
    avg(fifty_two_week_high) AS fifty_two_week_high_avg,
    avg(fifty_two_week_low) AS fifty_two_week_low_avg,
    avg(shares_outstanding) AS shares_outstanding_avg,
    rank() OVER (ORDER BY round(avg(fifty_two_week_high), 6) DESC) AS fifty_two_week_high_rank,
    rank() OVER (ORDER BY round(avg(fifty_two_week_low), 6)) AS fifty_two_week_low_rank
FROM silver_daily_market JOIN listed_bars USING (dm_s_symb, dm_date)
GROUP BY exchange_id
