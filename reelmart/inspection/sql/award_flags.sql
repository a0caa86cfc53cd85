-- Each movie's awards and winner flag.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    oscars_won, has_oscars
FROM fact_movie_performance
