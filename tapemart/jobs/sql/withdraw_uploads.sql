WITH refused AS (
    SELECT * FROM strict_file_load WHERE NOT accepted
), remaining_lines AS (
    SELECT * FROM finwire ANTI JOIN (SELECT * FROM refused WHERE source = 'finwire') USING (file_name, batch_no)
), remaining_bars AS (
    SELECT * FROM daily_market
    UNION ALL
    SELECT * EXCLUDE (file_name, batch_no)
    FROM ingest_price_files ANTI JOIN (SELECT * FROM refused WHERE source = 'price_lines') USING (file_name, batch_no)
), old_rows AS (
    WITH daily_market AS (SELECT * FROM all_landed_bars) SELECT * FROM $warehouse_rows
), new_rows AS (
    WITH finwire AS (SELECT * FROM remaining_lines), daily_market AS (SELECT * FROM remaining_bars)
    SELECT * FROM $warehouse_rows
), copies AS (
    SELECT table_name, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM (
        SELECT *, true AS is_old FROM old_rows
        UNION ALL SELECT *, false FROM new_rows
        UNION ALL SELECT unnest([
            'silver_companies', 'silver_securities', 'silver_financials', 'silver_daily_market', 'dim_company',
            'dim_security', 'fact_market_history'
        ]), NULL, NULL
    )
    GROUP BY table_name, row_text
)
SELECT table_name, sum(old)::BIGINT AS rows_before, sum(greatest(old - new, 0))::BIGINT AS rows_removed,
    sum(greatest(new - old, 0))::BIGINT AS rows_added, sum(new)::BIGINT AS rows_after
FROM copies GROUP BY table_name
