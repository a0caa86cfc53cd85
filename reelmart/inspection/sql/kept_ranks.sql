-- The rank that de-duplication keeps as each movie's id.
-- uses: keyed_entries
SELECT movie_title, release_year, min(movie_id) AS movie_id FROM keyed_entries GROUP BY ALL
