SELECT 'finwire_shared' AS table_name, count(*) AS row_count, min(pts)::DATE AS first_day, max(pts)::DATE AS last_day
FROM finwire_shared
UNION ALL SELECT 'company', count(*), min(pts)::DATE, max(pts)::DATE FROM bronze_company
UNION ALL SELECT 'security', count(*), min(pts)::DATE, max(pts)::DATE FROM bronze_security
UNION ALL SELECT 'financial', count(*), min(pts)::DATE, max(pts)::DATE FROM bronze_financial
UNION ALL SELECT 'rejects', count(*), NULL, NULL FROM finwire_rejects
UNION ALL SELECT 'daily_market', count(*), min(dm_date), max(dm_date) FROM daily_market
