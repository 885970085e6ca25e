WITH deliveries AS (
    SELECT trim(substr(line, 79, 10), ' ') AS company_id, max(batch_no) AS last_batch_no
    FROM tagged_lines
    WHERE rec_type = 'CMP' AND pts IS NOT NULL
        AND trim(substr(line, 89, 4), ' ') IN (SELECT st_id FROM status_type)
        AND trim(substr(line, 93, 2), ' ') IN (SELECT in_id FROM industry)
    GROUP BY ALL
)
SELECT * FROM silver_companies JOIN deliveries USING (company_id)
