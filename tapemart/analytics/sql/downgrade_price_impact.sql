SELECT spell.company_id, spell.effective_timestamp AS downgraded_at, previous_rating, sp_rating, symbol,
    count(*) FILTER (spell.effective_timestamp::DATE - dm_date BETWEEN 1 AND 30) AS bars_before,
    avg(dm_close) FILTER (spell.effective_timestamp::DATE - dm_date BETWEEN 1 AND 30) AS close_before,
    count(*) FILTER (dm_date - spell.effective_timestamp::DATE BETWEEN 1 AND 30) AS bars_after,
    avg(dm_close) FILTER (dm_date - spell.effective_timestamp::DATE BETWEEN 1 AND 30) AS close_after
FROM rating_spells AS spell
JOIN security_versions AS version ON version.company_id = spell.company_id
    AND spell.effective_timestamp BETWEEN version.effective_timestamp AND version.end_timestamp
LEFT JOIN daily_bars ON dm_s_symb = symbol AND dm_close > 0
WHERE is_lowgrade AND previous_rating IN ('AAA', 'AA+', 'AA', 'AA-', 'A+', 'A', 'A-', 'BBB+', 'BBB', 'BBB-')
GROUP BY ALL
