-- The typed values of the lines that load.
-- uses: parsed_lines
SELECT
    file_id, line_no,
    cells[1]::BIGINT AS rank,
    cells[2] AS title,
    cells[3]::BIGINT AS year,
    cells[4] AS genres,
    cells[5] AS director,
    cells[6] AS main_actors,
    cells[7] AS country,
    cells[8]::DOUBLE AS imdb_rating,
    cells[9]::BIGINT AS rotten_tomatoes_pct,
    cells[10]::BIGINT AS runtime_mins,
    cells[11] AS language,
    cells[12]::BIGINT AS oscars_won,
    cells[13]::DOUBLE AS box_office_millions,
    cells[14]::BIGINT AS metacritic_score
FROM parsed_lines
WHERE reason IS NULL
