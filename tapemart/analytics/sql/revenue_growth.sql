WITH quarters AS (
    SELECT company_id, year, quarter, revenue FROM quarterly_filings WHERE quarter BETWEEN 1 AND 4
)
SELECT own.*, prior.revenue AS prior_year_revenue,
    CASE WHEN prior.revenue > 0 THEN (own.revenue - prior.revenue) / prior.revenue END AS growth,
    (
        SELECT CASE WHEN count(*) = 4 THEN sum(past.revenue) END FROM quarters AS past
        WHERE past.company_id = own.company_id
            AND (own.year - past.year) * 4 + own.quarter - past.quarter BETWEEN 0 AND 3
    ) AS trailing_revenue
FROM quarters AS own
LEFT JOIN quarters AS prior
    ON prior.company_id = own.company_id AND prior.year = own.year - 1 AND prior.quarter = own.quarter
