-- The mean audience rating of each year, rounded as in the quality report.
-- uses: stg_movies_cleaned
SELECT release_year, round(avg(imdb_rating)::DECIMAL(28, 10), 2)::DOUBLE AS avg_rating
FROM stg_movies_cleaned
GROUP BY ALL
