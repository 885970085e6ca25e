WITH pieces AS (
    SELECT symbol, exchange_id, dividend, sk_company_id, sp_rating,
        greatest(security.effective_timestamp, issuer.effective_timestamp) AS effective_timestamp,
        least(security.end_timestamp, issuer.end_timestamp) AS end_timestamp,
        security.is_current AND issuer.is_current AS is_current
    FROM security_versions AS security JOIN keyed_companies AS issuer USING (company_id)
)
SELECT md5(symbol || strftime(effective_timestamp, '-%Y-%m-%d %H:%M:%S.%g')) AS sk_security_id,
    * REPLACE (strftime(end_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS end_timestamp)
FROM pieces
WHERE effective_timestamp <= pieces.end_timestamp
