-- Directors and actors with two or more movies in common.
-- uses: movie_names
WITH directed AS (
    SELECT
        name AS director_name, movie_title, release_year, imdb_rating,
        count(*) OVER (PARTITION BY name) AS director_movies,
        avg(imdb_rating) OVER (PARTITION BY name) AS director_avg_rating
    FROM movie_names
    WHERE dimension = 'dim_directors' AND name <> 'Unknown'
),
acted AS (
    SELECT name AS actor_name, movie_title, release_year
    FROM movie_names
    WHERE dimension = 'dim_actors' AND name <> 'Unknown'
)
SELECT
    director_name, actor_name,
    count(*) AS movies,
    avg(imdb_rating) AS avg_rating,
    any_value(director_movies) AS director_movies,
    any_value(director_avg_rating) AS director_avg_rating,
    rank() OVER (PARTITION BY director_name ORDER BY count(*) DESC) AS partner_rank
FROM directed JOIN acted USING (movie_title, release_year)
GROUP BY director_name, actor_name
HAVING count(*) >= 2
