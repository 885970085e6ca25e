SELECT md5(company_id || strftime(effective_timestamp, '-%Y-%m-%d %H:%M:%S.%g')) AS sk_company_id,
    * EXCLUDE (effective_timestamp, end_timestamp, is_current),
    -- The ratings below investment grade, best to worst.
    sp_rating IN ('BB+', 'BB', 'BB-', 'B+', 'B', 'B-', 'CCC+', 'CCC', 'CCC-', 'CC', 'C', 'D') AS is_lowgrade,
    effective_timestamp, end_timestamp, is_current
FROM company_versions
