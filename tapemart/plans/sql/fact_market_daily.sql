SELECT symbol, sk_security_id, sk_company_id, dm_date AS sk_date_id, dividend / nullif(dm_close, 0) / 100 AS yield,
    fifty_two_week_high, fifty_two_week_high_date AS sk_fifty_two_week_high_date,
    fifty_two_week_low, fifty_two_week_low_date AS sk_fifty_two_week_low_date,
    dm_close AS closeprice, dm_high AS dayhigh, dm_low AS daylow, dm_vol AS volume,
    (SELECT count(*) FROM keyed_filings WHERE keyed_filings.sk_company_id = version.sk_company_id) AS filing_count
FROM silver_daily_market
JOIN keyed_securities AS version ON symbol = dm_s_symb
WHERE dm_date::TIMESTAMP BETWEEN effective_timestamp AND end_timestamp
