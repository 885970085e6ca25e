WITH resolved AS (
    SELECT symbol, issue_type, MAP {'ACTV': 'Active', 'INAC': 'Inactive'}[status] AS status, record.name,
        ex_id AS exchange_id, sh_out AS shares_outstanding, first_trade_date, first_exchange_date, dividend,
        issuer.name AS company_name, company_id, pts AS effective_timestamp
    FROM bronze_security AS record
    LEFT JOIN citable_companies AS issuer
        ON (cik = number OR record.company_name = issuer.name) AND pts BETWEEN valid_from AND valid_to
)
SELECT *,
    coalesce(lead(effective_timestamp) OVER history - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999')
        AS end_timestamp,
    lead(false, 1, true) OVER history AS is_current
FROM resolved
WINDOW history AS (
    PARTITION BY symbol
    ORDER BY effective_timestamp, issue_type, status NULLS FIRST, name, exchange_id, shares_outstanding,
        first_trade_date, first_exchange_date, dividend, company_name NULLS FIRST, company_id NULLS FIRST
)
