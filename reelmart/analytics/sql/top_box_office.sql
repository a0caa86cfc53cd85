-- The first ten pairs of a fact and a movie with its id, by takings.
-- uses: fact_movie_performance, stg_movies_cleaned
SELECT movie_title, box_office_millions, imdb_rating, oscars_won
FROM (SELECT * EXCLUDE (movie_title) FROM fact_movie_performance)
JOIN (SELECT movie_id, movie_title FROM stg_movies_cleaned) USING (movie_id)
ORDER BY box_office_millions DESC, movie_id, movie_title, imdb_rating NULLS LAST, oscars_won
LIMIT 10
