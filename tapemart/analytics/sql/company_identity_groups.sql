WITH RECURSIVE ties AS (
    SELECT company_id, 'name' AS kind, name AS shared FROM company_versions WHERE name <> ''
    UNION
    SELECT company_id, 'symbol', symbol FROM security_versions WHERE company_id IS NOT NULL
), reach AS (
    SELECT company_id, company_id AS reached FROM company_versions
    UNION
    SELECT reach.company_id, far.company_id
    FROM reach JOIN ties AS near ON near.company_id = reached JOIN ties AS far USING (kind, shared)
)
SELECT company_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY company_id
