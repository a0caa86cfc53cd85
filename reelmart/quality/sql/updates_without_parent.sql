-- The corrections whose rank or year no movie has.
-- uses: stg_movies_cleaned
SELECT 'rank' AS column_name, update_id, rank AS value
FROM movie_updates ANTI JOIN stg_movies_cleaned ON rank = movie_id
WHERE rank IS NOT NULL
UNION ALL
SELECT 'year', update_id, year
FROM movie_updates ANTI JOIN stg_movies_cleaned ON year = release_year
WHERE year IS NOT NULL
