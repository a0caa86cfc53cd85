-- By how many points of 100 the audience rates each movie above the mean of its critics.
-- uses: stg_movies_cleaned
SELECT
    movie_title, release_year,
    imdb_rating * 10 - (rotten_tomatoes_pct + metacritic_score) / 2 AS audience_lead
FROM stg_movies_cleaned
