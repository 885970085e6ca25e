-- Company versions with their id as the number by which records cite it.
SELECT company_id, name, effective_timestamp AS valid_from, end_timestamp AS valid_to,
    CASE WHEN regexp_full_match(company_id, '[+-]?[0-9]+') THEN company_id::BIGINT END AS number
FROM company_versions
