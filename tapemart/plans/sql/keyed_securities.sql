SELECT md5(symbol || strftime(effective_timestamp, '-%Y-%m-%d %H:%M:%S.%g')) AS sk_security_id,
    symbol, issue_type AS issue, status, name, exchange_id,
    (
        SELECT sk_company_id FROM keyed_companies AS issuer
        WHERE issuer.company_id = version.company_id
            AND issuer.effective_timestamp <= version.effective_timestamp
            AND issuer.end_timestamp >= version.effective_timestamp
    ) AS sk_company_id,
    shares_outstanding, first_trade_date, first_exchange_date, dividend, effective_timestamp, end_timestamp, is_current
FROM security_versions AS version
WHERE company_id IS NOT NULL
