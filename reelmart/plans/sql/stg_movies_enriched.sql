-- The movies with defaults, each in the highest class whose bound it reaches.
-- uses: stg_movies_cleaned, class_bounds
SELECT
    movie_id, movie_title, release_year,
    ifnull(director_raw, 'Unknown') AS director,
    ifnull(country_raw, 'Unknown') AS country,
    ifnull(language_raw, 'Unknown') AS language,
    genres_raw, actors_raw, country_raw AS country_list, language_raw AS language_list,
    ifnull(runtime_mins, 0) AS runtime_mins,
    ifnull(oscars_won, 0) AS oscars_won,
    imdb_rating, rotten_tomatoes_pct, metacritic_score,
    ifnull(box_office_millions, 0) AS box_office_millions,
    if(imdb_rating IS NULL, 'No Rating', ifnull(reached.rating, 'Average')) AS rating_category,
    ifnull(reached.takings, 'Unknown') AS box_office_category,
    ifnull(reached.awards, 'No Oscar') AS oscar_category,
    release_year - (release_year % 10 + 10) % 10 AS decade,
    if(decade < 1930, 'Classic Era (<1930)',
        if(decade < 2010, decade || 's', 'Modern Era (2010s+)')) AS era,
    ifnull(reached.runtime, 'Unknown') AS runtime_category,
    loaded_at
FROM stg_movies_cleaned AS m, LATERAL (
    SELECT
        max_by(label, lowest) FILTER (scale = 'rating' AND lowest <= m.imdb_rating),
        max_by(label, lowest) FILTER (scale = 'takings' AND lowest <= m.box_office_millions),
        max_by(label, lowest) FILTER (scale = 'awards' AND lowest <= m.oscars_won),
        max_by(label, lowest) FILTER (scale = 'runtime' AND lowest <= m.runtime_mins)
    FROM class_bounds
) AS reached (rating, takings, awards, runtime)
