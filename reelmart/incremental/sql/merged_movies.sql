-- The cleaned movies after all corrections and deletions.
-- uses: stg_movies_cleaned, winning_updates
SELECT * EXCLUDE (is_deleted) FROM winning_updates WHERE NOT is_deleted
UNION ALL
SELECT * EXCLUDE (loaded_at), NULL
FROM stg_movies_cleaned ANTI JOIN winning_updates USING (movie_title, release_year)
