-- Each movie's takings and their class; a true zero is as unknown as a missing amount.
-- uses: stg_movies_enriched
SELECT movie_title, release_year, box_office_millions, box_office_category
FROM stg_movies_enriched
