-- Each movie's review score or, failing that, its critics' approval.
-- uses: stg_movies_cleaned
SELECT movie_title, release_year, ifnull(metacritic_score, rotten_tomatoes_pct) AS critics_score
FROM stg_movies_cleaned
