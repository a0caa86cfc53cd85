-- Each movie's row in a snapshot beside its row in the one before; either may be null.
-- uses: snapshot_movies, snapshot_calendar
FROM (
    SELECT snapshot_at, movie_title, release_year, m AS later
    FROM snapshot_movies AS m JOIN snapshot_calendar USING (snapshot_at)
    WHERE previous_at IS NOT NULL
)
FULL JOIN (
    SELECT next_at AS snapshot_at, movie_title, release_year, m AS earlier
    FROM snapshot_movies AS m JOIN snapshot_calendar USING (snapshot_at)
    WHERE next_at IS NOT NULL
) USING (snapshot_at, movie_title, release_year)
