-- Filings numbered within their company, with the earnings per share of the four before.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY quarter_start_date, effective_timestamp, eps) AS place
    FROM keyed_filings
)
SELECT *, round(coalesce(sum(eps) OVER past, 0), 6) AS sum_basic_eps
FROM numbered
WINDOW past AS (PARTITION BY company_id ORDER BY place ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
