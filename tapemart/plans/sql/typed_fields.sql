-- One row per typed field of a security or filing line, with its text and whether that is valid.
WITH layout (rec_type, field, position, width, kind) AS (
    VALUES
        ('SEC', 'sh_out', 120, 13, 'integer'),
        ('SEC', 'first_trade_date', 133, 8, 'date'),
        ('SEC', 'first_exchange_date', 141, 8, 'date'),
        ('SEC', 'dividend', 149, 12, 'decimal'),
        ('FIN', 'year', 19, 4, 'integer'),
        ('FIN', 'quarter', 23, 1, 'integer'),
        ('FIN', 'quarter_start_date', 24, 8, 'date'),
        ('FIN', 'posting_date', 32, 8, 'date'),
        ('FIN', 'revenue', 40, 17, 'decimal'),
        ('FIN', 'earnings', 57, 17, 'decimal'),
        ('FIN', 'eps', 74, 12, 'decimal'),
        ('FIN', 'diluted_eps', 86, 12, 'decimal'),
        ('FIN', 'margin', 98, 12, 'decimal'),
        ('FIN', 'inventory', 110, 17, 'decimal'),
        ('FIN', 'assets', 127, 17, 'decimal'),
        ('FIN', 'liabilities', 144, 17, 'decimal'),
        ('FIN', 'sh_out', 161, 13, 'integer'),
        ('FIN', 'diluted_sh_out', 174, 13, 'integer')
)
SELECT file_name, batch_no, line_no, field, position,
    trim(substr(line, position, width), ' ') AS text,
    CASE kind
        WHEN 'integer' THEN regexp_full_match(text, '[+-]?[0-9]+')
        WHEN 'date' THEN regexp_full_match(text, '[0-9]{8}') AND text NOT LIKE '0000%'
            AND try_strptime(text, '%Y%m%d') IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
    END AS is_valid
FROM tagged_lines JOIN layout USING (rec_type)
