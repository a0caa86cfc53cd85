-- Each movie's runtime, awards and takings, with 0 where one is missing.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, runtime_mins, oscars_won, box_office_millions
FROM stg_movies_enriched
