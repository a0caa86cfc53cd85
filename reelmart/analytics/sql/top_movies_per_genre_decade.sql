-- The three best-rated movies of each genre in each decade.
-- uses: movie_names, dim_time
SELECT
    name AS genre_name,
    decade,
    row_number() OVER (
        PARTITION BY name, decade ORDER BY imdb_rating DESC, movie_id, movie_title, release_year
    )::INT AS position,
    movie_id, movie_title, release_year, imdb_rating
FROM movie_names JOIN dim_time ON year = release_year
WHERE dimension = 'dim_genres' AND imdb_rating BETWEEN 0 AND 10
QUALIFY position <= 3
