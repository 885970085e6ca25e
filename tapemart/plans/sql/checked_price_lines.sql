-- Every price line with its typed fields and the first field at fault, if any.
WITH cut AS (
    SELECT *, coalesce(trim(line, ' '), '') = '' AS is_blank, string_split(line, '|') AS fields,
        list_transform(fields, lambda text: nullif(trim(text, ' '), '')) AS texts
    FROM price_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(texts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND texts[1] NOT LIKE '0000%'
            THEN try_cast(texts[1] AS DATE) END AS dm_date,
        list_transform(texts, lambda text:
            CASE WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        ) AS numbers
    FROM cut
)
SELECT file_name, batch_no, line_no, line, is_blank, dm_date, nullif(fields[2], '') AS dm_s_symb,
    numbers[3] AS dm_close, numbers[4] AS dm_high, numbers[5] AS dm_low, numbers[6] AS dm_vol,
    CASE WHEN is_blank THEN NULL
        WHEN len(fields) <> 6 THEN 'field_count'
        WHEN texts[1] IS NOT NULL AND dm_date IS NULL THEN 'dm_date'
        WHEN texts[3] IS NOT NULL AND dm_close IS NULL THEN 'dm_close'
        WHEN texts[4] IS NOT NULL AND dm_high IS NULL THEN 'dm_high'
        WHEN texts[5] IS NOT NULL AND dm_low IS NULL THEN 'dm_low'
        WHEN texts[6] IS NOT NULL AND dm_vol IS NULL THEN 'dm_vol'
    END AS bad_field
FROM typed
