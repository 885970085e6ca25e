SELECT grouping(exchange_id, sp_rating, industry) AS rolled_up, exchange_id, sp_rating, industry, count(*) AS row_count,
    avg(high) AS fifty_two_week_high_avg, avg(low) AS fifty_two_week_low_avg, avg(shares) AS shares_outstanding_avg
FROM star_rows
GROUP BY CUBE (exchange_id, sp_rating, industry)
HAVING count(*) > 0
