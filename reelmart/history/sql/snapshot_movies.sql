-- Each snapshot cleaned on its own.
SELECT DISTINCT ON (snapshot_at, movie_title, release_year)
    snapshot_at,
    rank AS movie_id,
    trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g'), ' ') AS movie_title,
    year AS release_year,
    imdb_rating, rotten_tomatoes_pct, metacritic_score,
    runtime_mins, oscars_won, box_office_millions,
    nullif(trim(genres, ' '), '') AS genres_raw,
    nullif(trim(director, ' '), '') AS director_raw,
    nullif(trim(main_actors, ' '), '') AS actors_raw,
    nullif(trim(country, ' '), '') AS country_raw,
    nullif(trim(language, ' '), '') AS language_raw
FROM movie_snapshots
WHERE COLUMNS(['rank', 'title', 'year']) IS NOT NULL
ORDER BY ALL NULLS LAST
