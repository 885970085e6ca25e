SELECT exchange_id, date_trunc('week', dm_date)::DATE AS week_start,
    count(*) AS bars, sum(dm_vol) AS volume, sum(dm_close * dm_vol) AS turnover
FROM listed_bars
GROUP BY ALL
