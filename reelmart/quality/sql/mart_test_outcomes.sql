-- The 55 tests of the star schema, on every cell of its tables.
-- uses: dim_movies, dim_time, fact_movie_performance
-- uses: dim_genres, dim_actors, dim_directors, dim_countries, dim_languages
-- uses: bridge_movie_genre, bridge_movie_actor, bridge_movie_director
-- uses: bridge_movie_country, bridge_movie_language
WITH records (model, record) AS (
    SELECT 'dim_movies', to_json(t) FROM dim_movies AS t
    UNION ALL SELECT 'dim_time', to_json(t) FROM dim_time AS t
    UNION ALL SELECT 'dim_genres', to_json(t) FROM dim_genres AS t
    UNION ALL SELECT 'dim_actors', to_json(t) FROM dim_actors AS t
    UNION ALL SELECT 'dim_directors', to_json(t) FROM dim_directors AS t
    UNION ALL SELECT 'dim_countries', to_json(t) FROM dim_countries AS t
    UNION ALL SELECT 'dim_languages', to_json(t) FROM dim_languages AS t
    UNION ALL SELECT 'bridge_movie_genre', to_json(t) FROM bridge_movie_genre AS t
    UNION ALL SELECT 'bridge_movie_actor', to_json(t) FROM bridge_movie_actor AS t
    UNION ALL SELECT 'bridge_movie_director', to_json(t) FROM bridge_movie_director AS t
    UNION ALL SELECT 'bridge_movie_country', to_json(t) FROM bridge_movie_country AS t
    UNION ALL SELECT 'bridge_movie_language', to_json(t) FROM bridge_movie_language AS t
    UNION ALL SELECT 'fact_movie_performance', to_json(t) FROM fact_movie_performance AS t
),
attributes (entity, dimension) AS (VALUES
    ('genre', 'dim_genres'), ('actor', 'dim_actors'), ('director', 'dim_directors'),
    ('country', 'dim_countries'), ('language', 'dim_languages')
),
declared (model, columns, tests) AS (
    FROM (VALUES
        ('dim_movies', ['movie_id'], ['not_null', 'unique']),
        ('dim_movies', ['movie_title'], ['not_null']),
        ('dim_movies', ['release_year'], ['not_null', 'relationships']),
        ('dim_time', ['time_id'], ['not_null', 'unique']),
        ('dim_time', ['year'], ['not_null']),
        ('fact_movie_performance', ['movie_id'], ['not_null', 'unique', 'relationships']),
        ('fact_movie_performance', ['time_id'], ['not_null', 'relationships']),
        ('fact_movie_performance', ['is_masterpiece', 'is_blockbuster'], ['accepted_values'])
    )
    UNION ALL
    SELECT dimension, [entity || '_id', entity || '_name'], ['not_null', 'unique'] FROM attributes
    UNION ALL
    SELECT 'bridge_movie_' || entity, ['movie_id', entity || '_id'], ['not_null', 'relationships']
    FROM attributes
),
tests AS (
    SELECT model, column_name, test
    FROM declared, unnest(columns) AS c (column_name), unnest(tests) AS t (test)
),
cells AS (
    SELECT model, column_name, test, record ->> column_name AS cell, count(*) AS n
    FROM tests JOIN records USING (model)
    GROUP BY ALL
),
parents AS (
    SELECT column_name AS parent_column, cell AS parent_cell
    FROM cells
    WHERE starts_with(model, 'dim_') AND test = 'unique'
)
SELECT
    model, column_name, test,
    ifnull(sum(CASE
        WHEN cell IS NULL THEN if(test = 'not_null', n, 0)
        WHEN test = 'unique' THEN (n > 1)::INT
        WHEN test = 'accepted_values' THEN (cell NOT IN ('0', '1'))::INT
        WHEN test = 'relationships' AND parent_cell IS NULL THEN n
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM tests
LEFT JOIN cells USING (model, column_name, test)
LEFT JOIN parents
    ON parent_cell = cell AND parent_column = replace(column_name, 'release_year', 'time_id')
GROUP BY model, column_name, test
