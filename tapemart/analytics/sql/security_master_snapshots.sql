WITH snapshots AS (
    SELECT DISTINCT date_trunc('quarter', dm_date)::DATE AS snapshot_date FROM daily_market
)
SELECT snapshot_date, symbol, security.status, exchange_id, shares_outstanding, security.company_id,
    issuer.name AS company_name, issuer.industry, sp_rating, eps
FROM snapshots
JOIN security_versions AS security ON snapshot_date BETWEEN security.effective_timestamp AND security.end_timestamp
LEFT JOIN company_versions AS issuer ON issuer.company_id = security.company_id
    AND snapshot_date BETWEEN issuer.effective_timestamp AND issuer.end_timestamp
LEFT JOIN filing_versions AS filing ON filing.company_id = security.company_id
    AND snapshot_date BETWEEN filing.effective_timestamp AND filing.end_timestamp
