-- Every mention of a genre, with its key.
-- uses: name_mentions, dim_genres
SELECT movie_id, genre_id, name AS genre_name
FROM name_mentions
JOIN dim_genres ON genre_name = name
WHERE dimension = 'dim_genres'
