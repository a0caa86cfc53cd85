-- The 39 tests of the raw table and staging, on every cell of those relations.
-- uses: stg_movies_cleaned, stg_movies_enriched, data_quality_report, class_bounds
WITH records (model, record) AS (
    SELECT 'movies_raw', to_json(t) FROM movies_raw AS t
    UNION ALL SELECT 'stg_movies_cleaned', to_json(t) FROM stg_movies_cleaned AS t
    UNION ALL SELECT 'stg_movies_enriched', to_json(t) FROM stg_movies_enriched AS t
    UNION ALL SELECT 'data_quality_report', to_json(t) FROM data_quality_report AS t
),
declared (model, test, columns, accepted) AS (VALUES
    ('movies_raw', 'not_null', ['rank', 'title', 'year', 'loaded_at'], []::TEXT[]),
    ('movies_raw', 'unique', ['rank'], []),
    ('stg_movies_cleaned', 'not_null',
        ['movie_id', 'movie_title', 'release_year', 'loaded_at', 'dbt_updated_at'], []),
    ('stg_movies_cleaned', 'unique', ['movie_id'], []),
    ('stg_movies_enriched', 'not_null', [
        'movie_id', 'movie_title', 'release_year', 'loaded_at', 'dbt_updated_at',
        'director', 'country', 'language', 'runtime_mins', 'oscars_won', 'box_office_millions',
        'decade', 'era', 'rating_category', 'box_office_category', 'oscar_category',
        'runtime_category'], []),
    ('stg_movies_enriched', 'unique', ['movie_id'], []),
    ('stg_movies_enriched', 'accepted_values', ['rating_category'],
        (SELECT list(label) || ['Average', 'No Rating'] FROM class_bounds WHERE scale = 'rating')),
    ('stg_movies_enriched', 'accepted_values', ['box_office_category'],
        (SELECT list(label) || ['Unknown'] FROM class_bounds WHERE scale = 'takings')),
    ('stg_movies_enriched', 'accepted_values', ['oscar_category'],
        (SELECT list(label) || ['No Oscar'] FROM class_bounds WHERE scale = 'awards')),
    ('data_quality_report', 'not_null',
        ['category', 'check_name', 'value', 'expected', 'status'], []),
    ('data_quality_report', 'accepted_values', ['category'],
        ['Row Counts', 'NULL Checks', 'Duplicates', 'Range Checks', 'Statistics', 'Enrichment']),
    ('data_quality_report', 'accepted_values', ['status'], ['PASS', 'FAIL', 'INFO'])
),
tests AS (SELECT model, test, accepted, unnest(columns) AS column_name FROM declared),
cells AS (
    SELECT model, column_name, test, record ->> column_name AS cell, count(*) AS n
    FROM tests JOIN records USING (model)
    WHERE column_name <> 'dbt_updated_at'
    GROUP BY ALL
)
SELECT
    model, column_name, test,
    ifnull(sum(CASE test
        WHEN 'not_null' THEN if(cell IS NULL, n, 0)
        WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::INT
        ELSE (NOT list_contains(accepted, cell))::INT
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'PASS', 'FAIL') AS status
FROM tests
LEFT JOIN cells USING (model, column_name, test)
GROUP BY model, column_name, test
