WITH all_lines AS (
    SELECT * FROM finwire
), all_bars AS (
    SELECT * FROM daily_market UNION ALL BY NAME SELECT * EXCLUDE (file_name) FROM ingest_price_files
), deliveries AS (
    SELECT batch_no AS latest FROM finwire UNION SELECT batch_no FROM price_lines
)
SELECT * RENAME (latest AS batch_no)
FROM deliveries, LATERAL (
    WITH finwire AS (SELECT * FROM all_lines WHERE batch_no <= latest),
        daily_market AS (SELECT * EXCLUDE (batch_no) FROM all_bars WHERE coalesce(batch_no, latest) <= latest)
    SELECT * FROM $rep_sp_rating
)
