WITH quotes AS (
    SELECT DISTINCT ON (dm_s_symb) * FROM market_52_week_calendar WHERE dm_close > 0 ORDER BY dm_date DESC
)
SELECT symbol, exchange_id, security.company_id, issuer.name AS company_name, sp_rating, is_lowgrade, eps,
    dm_date AS last_date, dm_close AS last_close, fifty_two_week_low, fifty_two_week_high,
    CASE WHEN fifty_two_week_high > fifty_two_week_low
        THEN (dm_close - fifty_two_week_low) / (fifty_two_week_high - fifty_two_week_low) END AS range_position
FROM security_versions AS security
LEFT JOIN keyed_companies AS issuer ON issuer.company_id = security.company_id AND issuer.is_current
LEFT JOIN filing_versions AS filing ON filing.company_id = security.company_id AND filing.is_current
LEFT JOIN quotes ON dm_s_symb = symbol
WHERE security.is_current AND security.status = 'Active'
