-- Every mention of a director, once per member that equals it in lower case.
-- uses: name_mentions, dim_directors
SELECT movie_id, director_id, name AS director_name
FROM name_mentions
JOIN dim_directors ON lower(director_name) = lower(name)
WHERE dimension = 'dim_directors'
