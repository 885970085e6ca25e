WITH versions AS (
    SELECT *, lag(sp_rating) OVER (PARTITION BY company_id ORDER BY effective_timestamp) AS rating_before
    FROM keyed_companies
    WHERE effective_timestamp <= end_timestamp
), numbered AS (
    SELECT *, count(*) FILTER (sp_rating IS DISTINCT FROM rating_before)
        OVER (PARTITION BY company_id ORDER BY effective_timestamp) AS spell
    FROM versions
)
SELECT company_id, sp_rating, is_lowgrade, first(rating_before ORDER BY effective_timestamp) AS previous_rating,
    min(effective_timestamp) AS effective_timestamp,
    strftime(max(end_timestamp), '%Y-%m-%d %H:%M:%S.%g') AS end_timestamp, count(*) AS versions
FROM numbered
GROUP BY company_id, spell, sp_rating, is_lowgrade
