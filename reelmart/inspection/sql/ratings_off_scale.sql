-- How many raw rows are off the scale of each rating, the review score included.
SELECT
    count(*) FILTER (imdb_rating NOT BETWEEN 0 AND 10) AS imdb_rating,
    count(*) FILTER (rotten_tomatoes_pct NOT BETWEEN 0 AND 100) AS rotten_tomatoes_pct,
    count(*) FILTER (metacritic_score NOT BETWEEN 0 AND 100) AS metacritic_score
FROM movies_raw
