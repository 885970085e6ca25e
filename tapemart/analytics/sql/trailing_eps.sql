SELECT sk_company_id, company_id, quarter_start_date, effective_timestamp, eps, sum_basic_eps FROM sequenced_filings
