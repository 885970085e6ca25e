WITH landed AS (
    SELECT dm_s_symb, dm_date, row_number() OVER (PARTITION BY dm_s_symb, dm_date) AS copy FROM daily_market
), judged AS (
    SELECT landed.*, greatest(filing_count, 1) AS repeats,
        CASE WHEN landed.dm_s_symb IS NULL OR landed.dm_date IS NULL THEN 'no_key'
            WHEN copy > 1 THEN 'superseded'
            WHEN market.dm_date IS NULL THEN 'no_extreme_date'
            WHEN landed.dm_s_symb NOT IN (SELECT symbol FROM security_versions) THEN 'unknown_symbol'
            WHEN version.symbol IS NULL THEN 'before_listing'
            WHEN version.company_id IS NULL THEN 'no_issuer'
            ELSE 'in_fact'
        END AS outcome
    FROM landed
    LEFT JOIN silver_daily_market AS market ON market.dm_s_symb = landed.dm_s_symb AND market.dm_date = landed.dm_date
    LEFT JOIN security_versions AS version
        ON version.symbol = landed.dm_s_symb AND landed.dm_date BETWEEN effective_timestamp AND end_timestamp
    LEFT JOIN fact_market_daily AS fact ON fact.symbol = landed.dm_s_symb AND sk_date_id = landed.dm_date
)
SELECT year(dm_date) AS bar_year, outcome, count(*) AS bars, count(DISTINCT dm_s_symb) AS symbols,
    sum(CASE WHEN outcome = 'in_fact' THEN repeats ELSE 0 END)::BIGINT AS fact_rows
FROM judged
GROUP BY ALL
