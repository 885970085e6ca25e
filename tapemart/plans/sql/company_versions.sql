WITH decoded AS (
    SELECT cik AS company_id, st_name AS status, company_name AS name, in_name AS industry, ceo_name AS ceo,
        address_line1, address_line2, postal_code, city, state_province, country, description, founding_date, sp_rating,
        pts AS effective_timestamp
    FROM bronze_company JOIN status_type ON status = st_id JOIN industry ON industry_id = in_id
)
SELECT *,
    coalesce(lead(effective_timestamp) OVER history - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999')
        AS end_timestamp,
    lead(false, 1, true) OVER history AS is_current
FROM decoded
WINDOW history AS (
    PARTITION BY company_id
    ORDER BY effective_timestamp, status NULLS FIRST, name, industry NULLS FIRST, ceo, address_line1, address_line2,
        postal_code, city, state_province, country, description, founding_date NULLS FIRST, sp_rating
)
