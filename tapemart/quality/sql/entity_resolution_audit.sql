WITH records AS (
    SELECT file_name, batch_no, line_no, rec_type, pts, cik,
        count(company_id) AS candidates,
        count(*) FILTER (valid_from > pts) AS later_candidates,
        count(*) FILTER (pts BETWEEN valid_from AND valid_to) AS matches
    FROM citing_lines LEFT JOIN citable_companies ON cik = number OR company_name = name
    GROUP BY ALL
)
SELECT rec_type, year(pts) AS posting_year, CASE WHEN cik IS NULL THEN 'name' ELSE 'id' END AS reference_kind,
    CASE WHEN matches = 1 THEN 'resolved'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN candidates = 0 THEN 'unknown'
        WHEN candidates = later_candidates THEN 'too_early'
        ELSE 'lapsed'
    END AS outcome,
    count(*) AS record_count, sum(greatest(matches, 1))::BIGINT AS silver_rows
FROM records
GROUP BY ALL
