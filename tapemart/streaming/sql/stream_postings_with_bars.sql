SELECT symbol, pts, count(DISTINCT dm_date) AS days_priced, min(dm_date) AS first_bar_date
FROM bronze_security LEFT JOIN daily_market ON dm_s_symb = symbol AND dm_date BETWEEN pts::DATE + 1 AND pts::DATE + 7
WHERE status = 'ACTV'
GROUP BY symbol, pts
