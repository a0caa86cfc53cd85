-- Each movie's awards and their class.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, oscars_won, oscar_category
FROM stg_movies_enriched
