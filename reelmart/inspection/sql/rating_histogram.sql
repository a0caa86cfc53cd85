-- The movies per whole point of audience rating.
-- uses: stg_movies_cleaned
SELECT floor(imdb_rating)::BIGINT AS points, count(*) AS movies
FROM stg_movies_cleaned
GROUP BY ALL
