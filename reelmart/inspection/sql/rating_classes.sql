-- Each movie's audience rating and its class.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, imdb_rating, rating_category
FROM stg_movies_enriched
