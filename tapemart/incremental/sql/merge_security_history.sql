WITH all_lines AS (
    SELECT * FROM finwire
), deliveries AS (
    SELECT batch_no AS latest, lead(batch_no) OVER (ORDER BY batch_no) AS next FROM all_lines GROUP BY batch_no
), states AS (
    SELECT latest, next, symbol, company_id, company_name, effective_timestamp, end_timestamp, is_current
    FROM deliveries, LATERAL (
        WITH finwire AS (SELECT * FROM all_lines WHERE batch_no <= latest) SELECT * FROM $silver_securities
    )
), signed AS (
    SELECT unnest([latest, next]) AS batch_no, * EXCLUDE (latest, next), unnest([1, -1]) AS sign FROM states
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM signed
WHERE batch_no IS NOT NULL
GROUP BY ALL
HAVING row_change <> 0
