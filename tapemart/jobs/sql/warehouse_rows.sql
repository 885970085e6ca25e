-- Every row of the histories, the 52-week table and the star schema, as text under its table's name.
SELECT 'silver_companies' AS table_name, stored::VARCHAR AS row_text FROM silver_companies AS stored
UNION ALL SELECT 'silver_securities', stored::VARCHAR FROM silver_securities AS stored
UNION ALL SELECT 'silver_financials', stored::VARCHAR FROM silver_financials AS stored
UNION ALL SELECT 'silver_daily_market', stored::VARCHAR FROM silver_daily_market AS stored
UNION ALL SELECT 'dim_company', stored::VARCHAR FROM dim_company AS stored
UNION ALL SELECT 'dim_security', stored::VARCHAR FROM dim_security AS stored
UNION ALL SELECT 'fact_market_history', stored::VARCHAR FROM fact_market_history AS stored
