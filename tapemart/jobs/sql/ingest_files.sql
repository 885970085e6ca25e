WITH lines AS (
    SELECT 'finwire' AS feed, file_name, batch_no, true AS lands, false AS malformed FROM finwire
    UNION ALL
    SELECT 'daily_market', file_name, batch_no, NOT is_blank AND bad_field IS NULL, bad_field IS NOT NULL
    FROM checked_price_lines
), judged AS (
    SELECT *, batch_no = min(batch_no) OVER (PARTITION BY feed, file_name) AS is_new FROM lines
), loads AS (
    SELECT DISTINCT unnest(['finwire', 'daily_market']) AS feed, batch_no FROM lines
)
SELECT feed, batch_no,
    count(DISTINCT file_name) FILTER (is_new) AS files_loaded,
    count(DISTINCT file_name) FILTER (NOT is_new) AS files_ignored,
    count(*) FILTER (is_new AND lands) AS rows_added,
    count(*) FILTER (is_new AND malformed) AS rows_rejected,
    (sum(rows_added) OVER (PARTITION BY feed ORDER BY batch_no))::BIGINT
        + CASE feed WHEN 'daily_market' THEN (SELECT count(*) FROM daily_market) ELSE 0 END AS table_rows
FROM loads LEFT JOIN judged USING (feed, batch_no)
GROUP BY feed, batch_no
