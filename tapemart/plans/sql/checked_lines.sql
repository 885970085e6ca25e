-- Every feed line with the first field at fault, if any, and the texts of its valid typed fields.
WITH fields AS (
    SELECT file_name, batch_no, line_no,
        arg_min(field, position) FILTER (NOT is_valid) AS first_invalid,
        map(list(field ORDER BY position), list(CASE WHEN is_valid THEN text END ORDER BY position)) AS texts
    FROM typed_fields
    GROUP BY ALL
)
SELECT tagged_lines.*, texts,
    CASE WHEN is_blank THEN NULL WHEN pts IS NULL THEN 'pts' ELSE first_invalid END AS bad_field
FROM tagged_lines LEFT JOIN fields USING (file_name, batch_no, line_no)
