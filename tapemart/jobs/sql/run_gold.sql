SELECT 'dim_company' AS table_name, count(*) AS row_count, count(DISTINCT sk_company_id) AS key_count
FROM keyed_companies
UNION ALL SELECT 'dim_security', count(*), count(DISTINCT sk_security_id) FROM keyed_securities
UNION ALL SELECT 'fact_market_history', count(*), count(DISTINCT (sk_security_id, sk_date_id)) FROM fact_market_history
UNION ALL SELECT 'rep_exchange', count(*), count(DISTINCT exchange_id) FROM rep_exchange
UNION ALL SELECT 'rep_sp_rating', count(*), count(DISTINCT sp_rating) FROM rep_sp_rating
