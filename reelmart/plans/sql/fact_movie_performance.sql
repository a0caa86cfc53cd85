-- The measures of each movie.
-- uses: stg_movies_enriched
SELECT
    movie_id, release_year AS time_id, movie_title,
    imdb_rating, rotten_tomatoes_pct, metacritic_score,
    (10 * imdb_rating + rotten_tomatoes_pct + metacritic_score) / 3 AS avg_rating_normalized,
    box_office_millions, oscars_won, runtime_mins,
    box_office_millions / nullif(greatest(runtime_mins, 0), 0) AS revenue_per_minute,
    box_office_millions / nullif(greatest(oscars_won, 0), 0) AS box_office_per_oscar,
    list_count([imdb_rating, rotten_tomatoes_pct, metacritic_score])::INT AS rating_sources_count,
    (rating_category = 'Masterpiece')::INT AS is_masterpiece,
    (box_office_category = 'Blockbuster')::INT AS is_blockbuster,
    (oscar_category <> 'No Oscar')::INT AS has_oscars,
    40 + 20 * rating_sources_count AS data_quality_score
FROM stg_movies_enriched
