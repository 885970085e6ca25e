WITH known AS (
    SELECT name, min(company_id) AS company_id FROM company_versions WHERE name <> '' GROUP BY name
), unknown AS (
    SELECT company_name, count(*) AS record_count FROM citing_lines
    WHERE company_name <> '' AND company_name NOT IN (SELECT name FROM known)
    GROUP BY company_name
), pairs AS (
    SELECT *,
        string_split(translate(company_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS cited,
        string_split(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS held
    FROM unknown JOIN known ON abs(length(company_name) - length(name)) <= 2
), measured AS (
    -- DuckDB counts edits in bytes, so each character of a pair first gets a one-byte stand-in.
    SELECT *, levenshtein(
        array_to_string(list_transform(cited, lambda c: chr(list_position(cited || held, c))), ''),
        array_to_string(list_transform(held, lambda c: chr(list_position(cited || held, c))), '')
    ) AS distance
    FROM pairs
)
SELECT DISTINCT ON (company_name)
    company_name AS unknown_name, name AS suggested_name, company_id, distance, record_count
FROM measured
WHERE distance <= 2
ORDER BY distance, name
