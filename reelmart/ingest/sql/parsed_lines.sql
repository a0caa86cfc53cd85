-- Each data line with its values as text and, if it is bad, the reason and column.
-- uses: line_fields
WITH layout (place, column_name, kind, longest) AS (VALUES
    (1, 'rank', 'whole', NULL),
    (2, 'title', 'text', 500),
    (3, 'year', 'whole', NULL),
    (4, 'genres', 'text', 200),
    (5, 'director', 'text', 200),
    (6, 'main_actors', 'text', 500),
    (7, 'country', 'text', 200),
    (8, 'imdb_rating', 'fraction', NULL),
    (9, 'rotten_tomatoes_pct', 'whole', NULL),
    (10, 'runtime_mins', 'whole', NULL),
    (11, 'language', 'text', 200),
    (12, 'oscars_won', 'whole', NULL),
    (13, 'box_office_millions', 'fraction', NULL),
    (14, 'metacritic_score', 'whole', NULL)
),
cells AS (
    SELECT
        *,
        if(fields[place] IN ('', 'NULL', 'null'), NULL, fields[place]) AS cell,
        try_cast(round(try_cast(cell AS DECIMAL(38, 18))) AS BIGINT) AS whole,
        try_cast(cell AS DOUBLE) AS fraction,
        CASE
            WHEN len(fields) IS DISTINCT FROM 14 THEN 'bad_shape'
            WHEN cell IS NULL THEN NULL
            WHEN kind = 'text' THEN if(length(cell) > longest, 'too_long', NULL)
            WHEN NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR (kind = 'whole' AND whole IS NULL)
                OR isfinite(fraction) IS NOT TRUE THEN 'bad_number'
        END AS fault
    FROM line_fields, layout
)
SELECT
    file_id, line_no, line,
    list(if(kind = 'whole', whole::TEXT, cell) ORDER BY place) AS cells,
    min_by(fault, place) AS reason,
    min_by(column_name, place) FILTER (fault <> 'bad_shape') AS column_name
FROM cells
GROUP BY file_id, line_no, line
