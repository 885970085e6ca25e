-- The numbers are the start and width of each field of a CMP record.
SELECT pts,
    substr(line, 19, 60) AS company_name,
    substr(line, 79, 10) AS cik,
    substr(line, 89, 4) AS status,
    substr(line, 93, 2) AS industry_id,
    substr(line, 95, 4) AS sp_rating,
    CASE WHEN regexp_full_match(substr(line, 99, 8), '[0-9]{8}') AND substr(line, 99, 4) <> '0000'
        THEN try_strptime(substr(line, 99, 8), '%Y%m%d')::DATE END AS founding_date,
    substr(line, 107, 80) AS address_line1,
    substr(line, 187, 80) AS address_line2,
    substr(line, 267, 12) AS postal_code,
    substr(line, 279, 25) AS city,
    substr(line, 304, 20) AS state_province,
    substr(line, 324, 24) AS country,
    substr(line, 348, 46) AS ceo_name,
    substr(line, 394, 150) AS description
FROM finwire_shared
WHERE rec_type = 'CMP'
