-- Each movie's audience rating and masterpiece flag.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    imdb_rating, is_masterpiece
FROM fact_movie_performance
