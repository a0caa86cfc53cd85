-- Successive snapshots with equal values share the difference of their number to their row number.
-- uses: snapshot_movies, snapshot_calendar
WITH states AS (
    SELECT snapshot_at, struct_pack(*COLUMNS(* EXCLUDE (snapshot_at))) AS movie FROM snapshot_movies
),
runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY movie ORDER BY snapshot_at) AS run
    FROM states JOIN snapshot_calendar USING (snapshot_at)
),
versions AS (
    SELECT movie, min(snapshot_at) AS valid_from, last(next_at ORDER BY snapshot_at) AS valid_to
    FROM runs
    GROUP BY movie, run
)
SELECT
    movie.*,
    row_number() OVER (
        PARTITION BY movie.movie_title, movie.release_year ORDER BY valid_from
    )::INT AS version,
    valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
