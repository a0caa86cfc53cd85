-- Each movie's three ratings and their mean on a scale of 100.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    imdb_rating, rotten_tomatoes_pct, metacritic_score, avg_rating_normalized
FROM fact_movie_performance
