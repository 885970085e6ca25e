WITH judged AS (
    SELECT *,
        NOT EXISTS (SELECT 1 FROM status_type WHERE st_id = status) AS bad_status,
        NOT EXISTS (SELECT 1 FROM industry WHERE in_id = industry_id) AS bad_industry
    FROM bronze_company
)
SELECT cik, pts, company_name, status, industry_id,
    CASE WHEN bad_status AND bad_industry THEN 'both' WHEN bad_status THEN 'status' ELSE 'industry' END AS reason,
    valid_from AS standing_since
FROM judged LEFT JOIN citable_companies ON company_id = cik AND pts BETWEEN valid_from AND valid_to
WHERE bad_status OR bad_industry
