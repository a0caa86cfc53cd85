-- Each movie's directors; null whether they are missing or the chart gave the placeholder.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, nullif(director, 'Unknown') AS director FROM stg_movies_enriched
