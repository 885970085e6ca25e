SELECT pts,
    trim(COLUMNS(['company_name', 'cik', 'status', 'industry_id', 'sp_rating']), ' '),
    founding_date,
    trim(COLUMNS(['address_line1', 'address_line2', 'postal_code', 'city', 'state_province', 'country']), ' '),
    trim(COLUMNS(['ceo_name', 'description']), ' ')
FROM bronze_company_padded
