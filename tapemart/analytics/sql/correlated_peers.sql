WITH listed AS (
    SELECT symbol, company_id, industry
    FROM security_versions AS security JOIN company_versions AS issuer USING (company_id)
    WHERE security.is_current AND issuer.is_current AND industry IS NOT NULL
), moves AS (
    SELECT listed.*, dm_date, daily_return FROM listed JOIN daily_returns ON symbol = dm_s_symb
    WHERE daily_return IS NOT NULL
), pairs AS (
    SELECT own.symbol, peer.symbol AS peer_symbol, count(*) AS shared_days,
        corr(own.daily_return, peer.daily_return) AS correlation
    FROM moves AS own JOIN moves AS peer USING (industry, dm_date)
    WHERE own.company_id != peer.company_id
    GROUP BY ALL
    HAVING shared_days >= 60 AND min(own.daily_return) < max(own.daily_return)
        AND min(peer.daily_return) < max(peer.daily_return)
), best AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer_symbol) AS place
    FROM pairs QUALIFY place <= 5
)
SELECT symbol, coalesce(place, 0) AS place, peer_symbol, industry, shared_days, correlation
FROM listed LEFT JOIN best USING (symbol)
