-- The ten biggest climbers and fallers of each snapshot.
-- uses: snapshot_pairs
WITH moves AS (
    SELECT
        snapshot_at, movie_title, release_year,
        earlier.movie_id AS previous_rank,
        later.movie_id AS current_rank,
        abs(current_rank - previous_rank) AS places,
        if(current_rank < previous_rank, 'up', 'down') AS direction
    FROM snapshot_pairs
    WHERE places > 0
)
SELECT
    snapshot_at, direction,
    row_number() OVER (
        PARTITION BY snapshot_at, direction
        ORDER BY places DESC, current_rank, movie_title, release_year
    )::INT AS position,
    movie_title, release_year, previous_rank, current_rank, places
FROM moves
QUALIFY position <= 10
