WITH RECURSIVE moves AS (
    SELECT from_rating, to_rating, sum(companies) / sum(sum(companies)) OVER (PARTITION BY from_rating) AS chance
    FROM rating_migration
    WHERE from_rating <> 'D'
    GROUP BY from_rating, to_rating
), spread AS (
    SELECT DISTINCT from_rating AS sp_rating, 0::BIGINT AS horizon_years, from_rating AS held, 1::DOUBLE AS weight
    FROM rating_migration
    UNION ALL
    SELECT sp_rating, horizon_years + 1, coalesce(to_rating, held), sum(weight * coalesce(chance, 1))
    FROM spread LEFT JOIN moves ON from_rating = held
    WHERE horizon_years < 10
    GROUP BY ALL
)
SELECT sp_rating, horizon_years, coalesce(sum(weight) FILTER (held = 'D'), 0) AS default_chance
FROM spread
WHERE horizon_years > 0
GROUP BY ALL
