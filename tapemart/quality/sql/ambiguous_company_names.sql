SELECT a.name, a.company_id AS company_id_a, b.company_id AS company_id_b,
    min(greatest(a.effective_timestamp, b.effective_timestamp)) AS first_shared,
    bool_or(a.is_current AND b.is_current) AS still_shared
FROM company_versions AS a JOIN company_versions AS b ON a.name = b.name AND a.company_id < b.company_id
WHERE greatest(a.effective_timestamp, b.effective_timestamp) <= least(a.end_timestamp, b.end_timestamp)
GROUP BY ALL
