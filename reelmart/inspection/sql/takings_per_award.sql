-- Each movie's takings, awards and their ratio.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    box_office_millions, oscars_won, box_office_per_oscar
FROM fact_movie_performance
