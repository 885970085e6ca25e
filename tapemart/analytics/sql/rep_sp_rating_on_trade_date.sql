SELECT sp_rating, count(*) AS bars,
    avg(fifty_two_week_high) AS fifty_two_week_high_avg,
    avg(fifty_two_week_low) AS fifty_two_week_low_avg,
    avg(shares_outstanding) AS shares_outstanding_avg,
    rank() OVER (ORDER BY round(avg(fifty_two_week_high), 6) DESC NULLS LAST) AS fifty_two_week_high_rank,
    rank() OVER (ORDER BY round(avg(fifty_two_week_low), 6) NULLS LAST) AS fifty_two_week_low_rank
FROM market_52_week_calendar JOIN issuers_by_day USING (dm_s_symb, dm_date)
GROUP BY sp_rating
