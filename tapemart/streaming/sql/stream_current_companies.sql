SELECT company_id, name, status, industry, sp_rating, is_lowgrade, effective_timestamp,
    count(*) OVER (PARTITION BY company_id) AS versions
FROM keyed_companies
QUALIFY is_current
