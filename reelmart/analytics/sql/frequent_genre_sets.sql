-- Grows each movie's subsets of genres one name at a time, keeping the frequent ones.
-- uses: movie_names
WITH RECURSIVE genres AS (
    SELECT
        (movie_title, release_year) AS movie,
        name,
        count(DISTINCT (movie_title, release_year)) OVER () AS total,
        count(*) OVER (PARTITION BY name) AS own_movies
    FROM movie_names
    WHERE dimension = 'dim_genres'
),
subsets AS (
    SELECT movie, [name] AS names, total, own_movies / total AS by_chance
    FROM genres
    WHERE own_movies >= greatest(2, total / 200)
    UNION ALL
    SELECT movie, s.names || [name], s.total, by_chance * own_movies / s.total
    FROM subsets AS s JOIN genres USING (movie)
    WHERE name > s.names[-1]
    QUALIFY count(*) OVER (PARTITION BY s.names, name) >= greatest(2, s.total / 200)
)
SELECT
    array_to_string(names, '|') AS genre_set,
    len(names)::INT AS set_size,
    count(*) AS movies,
    movies / any_value(total) AS support,
    support / any_value(by_chance) AS lift
FROM subsets
GROUP BY names
