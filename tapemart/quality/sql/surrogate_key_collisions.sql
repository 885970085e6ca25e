SELECT 'dim_company' AS dimension, sk_company_id AS surrogate_key, company_id AS natural_key, effective_timestamp,
    count(*) AS copies,
    (SELECT count(*) FROM fact_market_history AS fact WHERE fact.sk_company_id = version.sk_company_id) AS fact_rows
FROM keyed_companies AS version
GROUP BY sk_company_id, company_id, effective_timestamp
HAVING count(*) > 1
UNION ALL
SELECT 'dim_security', sk_security_id, symbol, effective_timestamp, count(*),
    (SELECT count(*) FROM fact_market_history AS fact WHERE fact.sk_security_id = version.sk_security_id)
FROM keyed_securities AS version
GROUP BY sk_security_id, symbol, effective_timestamp
HAVING count(*) > 1
