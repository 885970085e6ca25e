-- Every feed line with its tag and, if it starts with a valid one, its posting time.
SELECT *,
    substr(line, 16, 3) AS rec_type,
    CASE WHEN regexp_matches(line, '^[0-9]{8}-([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') AND line NOT LIKE '0000%'
        THEN try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') END AS pts,
    coalesce(trim(line, ' '), '') = '' AS is_blank
FROM finwire
