-- One row with the number of movies beyond one per id, or no row if the ids are unique.
-- uses: stg_movies_cleaned
SELECT count(*) - count(DISTINCT movie_id) AS surplus FROM stg_movies_cleaned HAVING surplus > 0
