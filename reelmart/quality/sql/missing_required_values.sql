-- One row per raw row and required value that it lacks.
SELECT column_name, rank, title, year, loaded_at
FROM movies_raw, LATERAL (VALUES
    ('rank', rank IS NULL),
    ('title', title IS NULL),
    ('year', year IS NULL),
    ('loaded_at', loaded_at IS NULL)
) AS required (column_name, missing)
WHERE missing
