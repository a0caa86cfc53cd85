-- The distinct genre names, before they are numbered.
-- uses: dim_genres
SELECT genre_name FROM dim_genres
