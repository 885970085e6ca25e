SELECT company_id, * EXCLUDE (company_id, company_name, end_timestamp, is_current),
    count(*) OVER filed AS filing_count,
    first(effective_timestamp) OVER filed AS first_posted,
    first(eps) OVER filed AS first_eps
FROM filing_versions
WHERE company_id IS NOT NULL
WINDOW filed AS (
    PARTITION BY company_id, year, quarter
    ORDER BY effective_timestamp, quarter_start_date, posting_date, revenue, earnings, eps, diluted_eps, margin,
        inventory, assets, liabilities, sh_out, diluted_sh_out
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER filed = filing_count
