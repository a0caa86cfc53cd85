-- One row per occurrence of an actor in the corrected movies.
-- uses: merged_movies
SELECT movie_id, trim(piece, ' ') AS actor_name
FROM merged_movies, unnest(string_split(actors_raw, '|')) AS pieces (piece)
WHERE actor_name <> ''
