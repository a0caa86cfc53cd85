-- The ids that occur more than once, before and after cleaning.
-- uses: stg_movies_cleaned
SELECT model, value, count(*) AS n_records
FROM (
    SELECT 'movies_raw' AS model, rank AS value FROM movies_raw
    UNION ALL SELECT 'stg_movies_cleaned', movie_id FROM stg_movies_cleaned
)
GROUP BY ALL
HAVING count(value) > 1
