SELECT 'companies' AS table_name, count(*) AS row_count, count(DISTINCT company_id) AS key_count,
    count(*) FILTER (is_current) AS current_count
FROM company_versions
UNION ALL SELECT 'daily_market', count(*), count(DISTINCT dm_s_symb), NULL FROM silver_daily_market
UNION ALL SELECT 'financials', count(*), count(DISTINCT [company_id]), count(*) FILTER (is_current) FROM filing_versions
UNION ALL SELECT 'securities', count(*), count(DISTINCT symbol), count(*) FILTER (is_current) FROM security_versions
