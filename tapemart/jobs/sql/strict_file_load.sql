WITH lines AS (
    SELECT 'finwire' AS source, file_name, batch_no, line_no, is_blank, bad_field FROM checked_lines
    UNION ALL
    SELECT 'price_lines', file_name, batch_no, line_no, is_blank, bad_field FROM checked_price_lines
)
SELECT source, file_name, batch_no, count(*) AS line_count, count(bad_field) AS malformed_count,
    min(line_no) FILTER (bad_field IS NOT NULL) AS first_bad_line_no, malformed_count = 0 AS accepted,
    CASE WHEN accepted THEN count(*) FILTER (NOT is_blank) ELSE 0 END AS rows_loaded
FROM lines
GROUP BY source, file_name, batch_no
