-- The smallest entry of each movie, comparing whole rows with nulls last.
-- Like every specification, it leaves out the columns that hold the run time.
-- uses: keyed_entries
SELECT DISTINCT ON (movie_title, release_year) *
FROM keyed_entries
ORDER BY ALL NULLS LAST
