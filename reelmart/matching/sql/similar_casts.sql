-- Counts the shared actors of every two movies that have any.
-- uses: movie_names
WITH roles AS (
    SELECT
        name, movie_title, release_year,
        count(*) OVER (PARTITION BY movie_title, release_year) AS cast_size
    FROM movie_names
    WHERE dimension = 'dim_actors' AND name <> 'Unknown'
    QUALIFY cast_size >= 3
)
SELECT
    a.movie_title AS title_a, a.release_year AS year_a,
    b.movie_title AS title_b, b.release_year AS year_b,
    count(*)::INT AS shared_actors,
    count(*) / (max(a.cast_size) + max(b.cast_size) - count(*)) AS similarity
FROM roles AS a JOIN roles AS b USING (name)
WHERE (a.movie_title, a.release_year) < (b.movie_title, b.release_year)
GROUP BY ALL
HAVING similarity >= 0.6
