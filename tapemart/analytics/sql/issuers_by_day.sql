-- For each final bar, the security and issuer versions valid at the midnight starting its day.
SELECT dm_s_symb, dm_date, shares_outstanding, company_id, industry, sp_rating
FROM daily_bars
JOIN security_versions AS security ON symbol = dm_s_symb
JOIN company_versions AS issuer USING (company_id)
WHERE dm_date BETWEEN security.effective_timestamp AND security.end_timestamp
    AND dm_date BETWEEN issuer.effective_timestamp AND issuer.end_timestamp
