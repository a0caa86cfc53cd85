-- Each movie's takings and blockbuster flag.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    box_office_millions, is_blockbuster
FROM fact_movie_performance
