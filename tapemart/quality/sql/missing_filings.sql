WITH covered AS (
    SELECT DISTINCT company_id, date_trunc('quarter', quarter_start_date) AS filed FROM keyed_filings
), steps AS (
    SELECT *, lead(filed) OVER (PARTITION BY company_id ORDER BY filed) AS filed_next FROM covered
)
SELECT company_id, (filed + INTERVAL 3 MONTH)::DATE AS first_missing,
    (filed_next - INTERVAL 3 MONTH)::DATE AS last_missing, date_diff('month', filed, filed_next) // 3 - 1 AS quarters
FROM steps
WHERE quarters > 0
