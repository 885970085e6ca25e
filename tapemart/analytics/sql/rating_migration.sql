WITH years AS (
    SELECT unnest(generate_series(year(min(effective_timestamp)), year(max(effective_timestamp)))) AS start_year
    FROM company_versions
)
SELECT start_year, opening.sp_rating AS from_rating, closing.sp_rating AS to_rating, count(*) AS companies,
    count(*) / sum(count(*)) OVER (PARTITION BY start_year, opening.sp_rating) AS share
FROM years
JOIN company_versions AS opening
    ON make_date(start_year, 1, 1) BETWEEN opening.effective_timestamp AND opening.end_timestamp
LEFT JOIN company_versions AS closing ON closing.company_id = opening.company_id
    AND make_date(start_year + 1, 1, 1) BETWEEN closing.effective_timestamp AND closing.end_timestamp
GROUP BY start_year, opening.sp_rating, closing.sp_rating
