WITH earnings AS (
    SELECT symbol, sk_date_id, issuer.company_id, closeprice, arg_max(sum_basic_eps, place) AS sum_basic_eps
    FROM fact_market_daily
    JOIN (SELECT DISTINCT sk_company_id, company_id FROM keyed_companies) AS issuer USING (sk_company_id)
    LEFT JOIN sequenced_filings AS filing ON filing.company_id = issuer.company_id AND effective_timestamp <= sk_date_id
    GROUP BY ALL
)
SELECT *, closeprice / nullif(sum_basic_eps, 0) AS pe_ratio FROM earnings
