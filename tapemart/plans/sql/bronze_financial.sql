SELECT pts,
    texts['year']::BIGINT AS year,
    texts['quarter']::BIGINT AS quarter,
    strptime(texts['quarter_start_date'], '%Y%m%d')::DATE AS quarter_start_date,
    strptime(texts['posting_date'], '%Y%m%d')::DATE AS posting_date,
    texts['revenue']::DOUBLE AS revenue,
    texts['earnings']::DOUBLE AS earnings,
    texts['eps']::DOUBLE AS eps,
    texts['diluted_eps']::DOUBLE AS diluted_eps,
    texts['margin']::DOUBLE AS margin,
    texts['inventory']::DOUBLE AS inventory,
    texts['assets']::DOUBLE AS assets,
    texts['liabilities']::DOUBLE AS liabilities,
    texts['sh_out']::BIGINT AS sh_out,
    texts['diluted_sh_out']::BIGINT AS diluted_sh_out,
    cik, company_name
FROM citing_lines
WHERE rec_type = 'FIN'
