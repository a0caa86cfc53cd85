-- One row per occurrence of a name in one of a movie's five lists, with its place in the list.
-- uses: stg_movies_cleaned
SELECT m.*, dimension, trim(piece, ' ') AS name, place
FROM stg_movies_cleaned AS m,
    LATERAL (VALUES
        ('dim_genres', genres_raw),
        ('dim_actors', actors_raw),
        ('dim_directors', director_raw),
        ('dim_countries', country_raw),
        ('dim_languages', language_raw)
    ) AS lists (dimension, list),
    unnest(string_split(list, '|')) WITH ORDINALITY AS pieces (piece, place)
WHERE trim(piece, ' ') <> ''
