WITH candidates AS (
    SELECT *, NULL::BIGINT AS batch_no FROM daily_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name) FROM ingest_price_files WHERE dm_s_symb IS NOT NULL AND dm_date IS NOT NULL
)
SELECT DISTINCT ON (dm_s_symb, dm_date) *,
    CASE WHEN batch_no IS NULL THEN 'kept'
        WHEN bool_or(batch_no IS NULL) OVER (PARTITION BY dm_s_symb, dm_date) THEN 'replaced'
        ELSE 'inserted'
    END AS origin
FROM candidates
ORDER BY batch_no DESC NULLS LAST, dm_vol DESC NULLS LAST, dm_close DESC NULLS LAST, dm_high DESC NULLS LAST,
    dm_low DESC NULLS LAST
