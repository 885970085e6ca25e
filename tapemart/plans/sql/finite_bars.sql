SELECT dm_date, dm_s_symb,
    CASE WHEN isfinite(dm_close) THEN dm_close END AS dm_close,
    CASE WHEN isfinite(dm_high) THEN dm_high END AS dm_high,
    CASE WHEN isfinite(dm_low) THEN dm_low END AS dm_low,
    CASE WHEN isfinite(dm_vol) THEN dm_vol END AS dm_vol
FROM daily_market
