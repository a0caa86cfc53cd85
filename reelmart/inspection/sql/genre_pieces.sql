-- Every trimmed piece of every movie's genre list, empty ones included.
-- uses: stg_movies_cleaned
SELECT movie_id, trim(unnest(string_split(genres_raw, '|')), ' ') AS piece
FROM stg_movies_cleaned
