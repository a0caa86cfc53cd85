-- The cleaned chart from top to bottom.
-- uses: stg_movies_cleaned
SELECT movie_id, movie_title, release_year FROM stg_movies_cleaned ORDER BY ALL
