-- Each movie's three ratings and how many of them exist.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    imdb_rating, rotten_tomatoes_pct, metacritic_score, rating_sources_count
FROM fact_movie_performance
