-- Each movie's era as the movie dimension names it.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, era
FROM stg_movies_enriched
