WITH routed AS (
    SELECT batch_no, pts,
        CASE WHEN bad_field IS NOT NULL THEN 'rejected'
            WHEN rec_type = 'CMP' THEN 'company'
            WHEN rec_type = 'SEC' THEN 'security'
            WHEN rec_type = 'FIN' THEN 'financial'
            ELSE 'ignored'
        END AS destination
    FROM checked_lines
)
SELECT batch_no, destination, count(*) AS line_count,
    min(pts) FILTER (destination NOT IN ('rejected', 'ignored')) AS first_pts,
    max(pts) FILTER (destination NOT IN ('rejected', 'ignored')) AS last_pts
FROM routed
GROUP BY ALL
