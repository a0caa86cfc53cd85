-- The latest usable update of each movie, cleaned.
SELECT DISTINCT ON (movie_title, release_year)
    rank AS movie_id,
    trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g'), ' ') AS movie_title,
    year AS release_year,
    imdb_rating, rotten_tomatoes_pct, metacritic_score,
    runtime_mins, oscars_won, box_office_millions,
    nullif(trim(genres, ' '), '') AS genres_raw,
    nullif(trim(director, ' '), '') AS director_raw,
    nullif(trim(main_actors, ' '), '') AS actors_raw,
    nullif(trim(country, ' '), '') AS country_raw,
    nullif(trim(language, ' '), '') AS language_raw,
    update_id, is_deleted
FROM movie_updates
WHERE title IS NOT NULL AND year IS NOT NULL AND (is_deleted OR rank IS NOT NULL)
ORDER BY changed_at DESC, update_id DESC
