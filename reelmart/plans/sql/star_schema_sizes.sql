-- Rows and distinct keys of the thirteen mart tables.
-- uses: dim_movies, dim_time, fact_movie_performance
-- uses: dim_genres, dim_actors, dim_directors, dim_countries, dim_languages
-- uses: bridge_movie_genre, bridge_movie_actor, bridge_movie_director
-- uses: bridge_movie_country, bridge_movie_language
SELECT 'dim_movies' AS relation, count(*) AS row_count, count(DISTINCT movie_id) AS distinct_keys
FROM dim_movies
UNION ALL SELECT 'dim_time', count(*), count(DISTINCT time_id)
FROM dim_time
UNION ALL SELECT 'dim_genres', count(*), count(DISTINCT genre_id)
FROM dim_genres
UNION ALL SELECT 'dim_actors', count(*), count(DISTINCT actor_id)
FROM dim_actors
UNION ALL SELECT 'dim_directors', count(*), count(DISTINCT director_id)
FROM dim_directors
UNION ALL SELECT 'dim_countries', count(*), count(DISTINCT country_id)
FROM dim_countries
UNION ALL SELECT 'dim_languages', count(*), count(DISTINCT language_id)
FROM dim_languages
UNION ALL SELECT 'bridge_movie_genre', count(*), count(DISTINCT (movie_id, genre_id))
FROM bridge_movie_genre
UNION ALL SELECT 'bridge_movie_actor', count(*), count(DISTINCT (movie_id, actor_id))
FROM bridge_movie_actor
UNION ALL SELECT 'bridge_movie_director', count(*), count(DISTINCT (movie_id, director_id))
FROM bridge_movie_director
UNION ALL SELECT 'bridge_movie_country', count(*), count(DISTINCT (movie_id, country_id))
FROM bridge_movie_country
UNION ALL SELECT 'bridge_movie_language', count(*), count(DISTINCT (movie_id, language_id))
FROM bridge_movie_language
UNION ALL SELECT 'fact_movie_performance', count(*), count(DISTINCT movie_id)
FROM fact_movie_performance
