-- Pairs of countries that share a movie.
-- uses: movie_names
WITH made AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS country_movies
    FROM movie_names
    WHERE dimension = 'dim_countries'
)
SELECT
    a.name AS country_a,
    b.name AS country_b,
    count(*) AS movies,
    min(release_year) AS first_year,
    ifnull(sum(a.box_office_millions), 0) AS total_box_office,
    movies / (max(a.country_movies) + max(b.country_movies) - movies) AS overlap
FROM made AS a JOIN made AS b USING (movie_title, release_year)
WHERE a.name < b.name
GROUP BY a.name, b.name
