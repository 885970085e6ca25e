SELECT file_name, batch_no, dm_date, dm_s_symb, dm_close, dm_high, dm_low, dm_vol
FROM checked_price_lines
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY file_name) AND NOT is_blank AND bad_field IS NULL
