WITH events AS (
    SELECT DISTINCT company_id, filing.effective_timestamp AS posted_at, symbol
    FROM keyed_filings AS filing JOIN security_versions AS version USING (company_id)
    WHERE filing.effective_timestamp BETWEEN version.effective_timestamp AND version.end_timestamp
), closes AS (
    SELECT dm_s_symb, dm_date, dm_close FROM daily_bars WHERE dm_close > 0
)
SELECT events.*, earlier.dm_date AS date_before, earlier.dm_close AS close_before,
    later.dm_date AS date_after, later.dm_close AS close_after,
    (later.dm_close - earlier.dm_close) / earlier.dm_close AS reaction
FROM events
ASOF JOIN closes AS earlier ON earlier.dm_s_symb = symbol AND earlier.dm_date < posted_at::DATE
ASOF JOIN closes AS later ON later.dm_s_symb = symbol AND later.dm_date > posted_at::DATE
WHERE date_before >= posted_at::DATE - 7 AND date_after <= posted_at::DATE + 7
