-- The genre links by title and year, which tell apart movies that share an id.
-- uses: name_mentions, dim_genres
SELECT movie_title, release_year, genre_name, genre_id
FROM name_mentions JOIN dim_genres ON genre_name = name
WHERE dimension = 'dim_genres'
