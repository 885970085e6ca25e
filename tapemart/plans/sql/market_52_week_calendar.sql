SELECT min(dm_low) OVER period AS fifty_two_week_low, max(dm_high) OVER period AS fifty_two_week_high, *,
    (min({'price': dm_low, 'day': dm_date}) FILTER (dm_low IS NOT NULL) OVER period).day AS fifty_two_week_low_date,
    (min({'price': -dm_high, 'day': dm_date}) FILTER (dm_high IS NOT NULL) OVER period).day AS fifty_two_week_high_date
FROM daily_bars
WINDOW period AS (PARTITION BY dm_s_symb ORDER BY dm_date RANGE INTERVAL 1 YEAR PRECEDING)
