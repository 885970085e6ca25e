-- The well-formed security and filing lines, with the id or the name of the company they cite.
SELECT *,
    trim(substr(line, CASE rec_type WHEN 'SEC' THEN 161 ELSE 187 END, 60), ' ') AS cited,
    CASE WHEN regexp_full_match(cited, '[+-]?[0-9]+') THEN try_cast(cited AS BIGINT) END AS cik,
    CASE WHEN cik IS NULL THEN cited END AS company_name
FROM checked_lines
WHERE rec_type IN ('SEC', 'FIN') AND bad_field IS NULL
