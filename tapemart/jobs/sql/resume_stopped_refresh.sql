WITH first_lines AS (
    SELECT * FROM finwire QUALIFY batch_no = min(batch_no) OVER ()
), early AS (
    WITH finwire AS (SELECT * FROM first_lines) SELECT * FROM $rep_exchange
), late AS (
    WITH daily_market AS (SELECT * FROM all_landed_bars) SELECT * FROM $rep_exchange
)
SELECT unnest(['first', 'stopped']) AS phase, * FROM early
UNION ALL
SELECT 'resumed', * FROM late
