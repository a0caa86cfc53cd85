-- The raw rows whose rank, if they have one, is no movie's id: the gaps in the ids.
-- uses: stg_movies_cleaned
SELECT rank, title, year FROM movies_raw ANTI JOIN stg_movies_cleaned ON rank = movie_id
