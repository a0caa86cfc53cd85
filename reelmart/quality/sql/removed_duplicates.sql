-- The entries that are left when each movie's survivor is taken away once.
-- uses: keyed_entries, stg_movies_cleaned
WITH removed AS (FROM keyed_entries EXCEPT ALL FROM stg_movies_cleaned)
SELECT
    movie_title, release_year, kept.movie_id AS kept_rank, lost.movie_id AS removed_rank,
    kept.details IS DISTINCT FROM lost.details AS values_differ
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (movie_id, loaded_at))) AS details FROM removed) AS lost
JOIN (
    SELECT *, row(*COLUMNS(* EXCLUDE (movie_id, loaded_at))) AS details FROM stg_movies_cleaned
) AS kept USING (movie_title, release_year)
