-- The movies whose id another movie has too.
-- uses: stg_movies_cleaned
SELECT movie_id, movie_title, release_year, count(*) OVER (PARTITION BY movie_id) AS movies_with_id
FROM stg_movies_cleaned
QUALIFY movies_with_id > 1
