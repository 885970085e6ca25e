SELECT 'status_type' AS lookup, st_id AS code, st_name AS name FROM status_type
UNION ALL
SELECT 'industry', in_id, in_name FROM industry
