-- The number of movies, unless it is the expected 95.
-- uses: stg_movies_cleaned
FROM (SELECT count(*) AS movie_count FROM stg_movies_cleaned) WHERE movie_count <> 95
