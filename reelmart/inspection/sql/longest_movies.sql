-- The ten longest movies, where a runtime in the wrong unit shows first.
-- uses: stg_movies_cleaned
SELECT movie_title, release_year, runtime_mins
FROM stg_movies_cleaned
ORDER BY runtime_mins DESC NULLS LAST, movie_title, release_year
LIMIT 10
