-- The lowest, highest and unrounded mean audience rating of the movies.
-- uses: stg_movies_cleaned
SELECT min(imdb_rating) AS lowest, max(imdb_rating) AS highest, avg(imdb_rating) AS mean
FROM stg_movies_cleaned
