WITH versions AS (
    SELECT * EXCLUDE (end_timestamp, is_current) REPLACE (founding_date::VARCHAR AS founding_date)
    FROM company_versions
    WHERE effective_timestamp <= end_timestamp
)
SELECT company_id, effective_timestamp AS changed_at, attribute, lag(text) OVER history AS old_value, text AS new_value
FROM versions UNPIVOT INCLUDE NULLS (text FOR attribute IN (COLUMNS(* EXCLUDE (company_id, effective_timestamp))))
WINDOW history AS (PARTITION BY company_id, attribute ORDER BY effective_timestamp)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
