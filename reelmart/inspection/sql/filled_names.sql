-- Each movie's director, country and language, with the placeholder where one is missing.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, director, country, language
FROM stg_movies_enriched
