-- The enriched movies in the dimension's column order.
-- uses: stg_movies_enriched
SELECT
    movie_id, movie_title, release_year, decade, era,
    imdb_rating, rating_category, rotten_tomatoes_pct, metacritic_score,
    runtime_mins, runtime_category, oscars_won, oscar_category,
    box_office_millions, box_office_category,
    director AS primary_director, country AS primary_country, language AS primary_language,
    genres_raw, actors_raw, country_list, language_list, loaded_at
FROM stg_movies_enriched
