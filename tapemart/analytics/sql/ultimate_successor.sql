WITH RECURSIVE handovers AS (
    SELECT lag(company_id) OVER (PARTITION BY symbol ORDER BY effective_timestamp) AS giver, company_id AS receiver,
        effective_timestamp
    FROM security_versions
    WHERE company_id IS NOT NULL AND effective_timestamp <= end_timestamp
), successors AS (
    SELECT giver, first(receiver ORDER BY effective_timestamp DESC, receiver) AS receiver
    FROM handovers
    WHERE giver <> receiver
    GROUP BY giver
), walks AS (
    SELECT giver AS origin, receiver AS reached, [giver] AS visited FROM successors
    UNION ALL
    SELECT origin, receiver, list_append(visited, giver)
    FROM walks JOIN successors ON giver = reached
    WHERE NOT list_contains(visited, giver)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT giver FROM successors)
)
SELECT giver AS company_id, receiver AS successor_id, reached AS final_id, len(visited) AS hops
FROM successors LEFT JOIN ends ON origin = giver
