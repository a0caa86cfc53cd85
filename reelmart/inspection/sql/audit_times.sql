-- When each movie's surviving entry was loaded, and when it was cleaned.
-- uses: stg_movies_cleaned
SELECT movie_title, release_year, loaded_at FROM stg_movies_cleaned
