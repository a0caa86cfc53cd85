-- The well-shaped lines as text columns, with the spellings of null resolved.
-- uses: line_fields
SELECT
    file_id, line_no,
    texts[1] AS rank,
    texts[2] AS title,
    texts[3] AS year,
    texts[4] AS genres,
    texts[5] AS director,
    texts[6] AS main_actors,
    texts[7] AS country,
    texts[8] AS imdb_rating,
    texts[9] AS rotten_tomatoes_pct,
    texts[10] AS runtime_mins,
    texts[11] AS language,
    texts[12] AS oscars_won,
    texts[13] AS box_office_millions,
    texts[14] AS metacritic_score
FROM (
    SELECT *, [if(field IN ('', 'NULL', 'null'), NULL, field) FOR field IN fields] AS texts
    FROM line_fields
    WHERE len(fields) = 14
)
