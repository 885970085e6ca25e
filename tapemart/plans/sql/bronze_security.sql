-- The numbers are the start and width of each text field of a SEC record.
SELECT pts,
    trim(substr(line, 19, 15), ' ') AS symbol,
    trim(substr(line, 34, 6), ' ') AS issue_type,
    trim(substr(line, 40, 4), ' ') AS status,
    trim(substr(line, 44, 70), ' ') AS name,
    trim(substr(line, 114, 6), ' ') AS ex_id,
    texts['sh_out']::BIGINT AS sh_out,
    strptime(texts['first_trade_date'], '%Y%m%d')::DATE AS first_trade_date,
    strptime(texts['first_exchange_date'], '%Y%m%d')::DATE AS first_exchange_date,
    texts['dividend']::DOUBLE AS dividend,
    cik, company_name
FROM citing_lines
WHERE rec_type = 'SEC'
