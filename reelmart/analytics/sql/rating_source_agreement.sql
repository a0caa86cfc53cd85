-- How the rating sources compare, two at a time, on a scale of 100.
-- uses: stg_movies_enriched
SELECT
    decade, pair,
    count(*) AS movies,
    avg(x) AS mean_first,
    avg(y) AS mean_second,
    avg(abs(x - y)) AS mean_abs_gap,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM stg_movies_enriched, LATERAL (VALUES
    ('imdb_rt', imdb_rating * 10, rotten_tomatoes_pct),
    ('imdb_mc', imdb_rating * 10, metacritic_score),
    ('rt_mc', rotten_tomatoes_pct, metacritic_score)
) AS pairs (pair, x, y)
WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
GROUP BY ALL
