-- Every combination of a fact row with dimension rows of its keys.
SELECT exchange_id, sp_rating, industry, fifty_two_week_high AS high, fifty_two_week_low AS low,
    shares_outstanding AS shares
FROM fact_market_history AS fact
JOIN keyed_companies AS company ON company.sk_company_id = fact.sk_company_id
JOIN keyed_securities AS security ON security.sk_security_id = fact.sk_security_id
