WITH resolved AS (
    SELECT record.* EXCLUDE (pts, cik, company_name), filer.name AS company_name, company_id, pts AS effective_timestamp
    FROM bronze_financial AS record
    LEFT JOIN citable_companies AS filer
        ON (cik = number OR record.company_name = filer.name) AND pts BETWEEN valid_from AND valid_to
)
SELECT *,
    coalesce(lead(effective_timestamp) OVER history - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999')
        AS end_timestamp,
    lead(false, 1, true) OVER history AS is_current
FROM resolved
WINDOW history AS (
    PARTITION BY company_id
    ORDER BY effective_timestamp, year, quarter, quarter_start_date, posting_date, revenue, earnings, eps,
        diluted_eps, margin, inventory, assets, liabilities, sh_out, diluted_sh_out
)
