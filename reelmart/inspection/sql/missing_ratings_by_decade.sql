-- How many movies of each decade lack each rating.
-- uses: stg_movies_enriched
SELECT
    decade,
    count(*) - count(imdb_rating) AS imdb_rating,
    count(*) - count(rotten_tomatoes_pct) AS rotten_tomatoes_pct,
    count(*) - count(metacritic_score) AS metacritic_score
FROM stg_movies_enriched
GROUP BY decade
