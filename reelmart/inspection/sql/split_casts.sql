-- Every raw cast list beside the names that are read from it.
SELECT
    rank, main_actors,
    [trim(piece, ' ') FOR piece IN string_split(main_actors, '|') IF trim(piece, ' ') <> '']
        AS actors
FROM movies_raw
