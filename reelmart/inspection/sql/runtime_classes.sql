-- Each movie's length and its class.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, runtime_mins, runtime_category
FROM stg_movies_enriched
