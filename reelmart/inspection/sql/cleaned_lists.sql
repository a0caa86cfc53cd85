-- The five lists of every raw row, trimmed and null where blank.
-- uses: renamed_entries
SELECT movie_id, COLUMNS('_raw$') FROM renamed_entries
