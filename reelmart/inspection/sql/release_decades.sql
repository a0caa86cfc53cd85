-- Each movie's decade.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, decade
FROM stg_movies_enriched
