SELECT DISTINCT ON (dm_s_symb, dm_date) *
FROM finite_bars
WHERE dm_s_symb IS NOT NULL AND dm_date IS NOT NULL
ORDER BY dm_vol DESC NULLS LAST, dm_close DESC NULLS LAST, dm_high DESC NULLS LAST, dm_low DESC NULLS LAST
