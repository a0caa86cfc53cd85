-- Each movie's takings, length and their ratio.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    box_office_millions, runtime_mins, revenue_per_minute
FROM fact_movie_performance
