WITH lines AS (
    SELECT batch_no, rec_type, pts,
        max(pts) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM tagged_lines
    WHERE pts IS NOT NULL AND rec_type IN ('CMP', 'SEC', 'FIN')
)
SELECT batch_no, rec_type, count(*) AS line_count, count(*) FILTER (pts < reached) AS late_count,
    max(reached::DATE - pts::DATE) FILTER (pts < reached) AS max_days_late
FROM lines
GROUP BY ALL
