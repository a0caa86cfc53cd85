-- The snapshots in order, each with its neighbours.
SELECT
    snapshot_at,
    row_number() OVER loads AS snapshot_no,
    lag(snapshot_at) OVER loads AS previous_at,
    lead(snapshot_at) OVER loads AS next_at
FROM movie_snapshots
GROUP BY snapshot_at
WINDOW loads AS (ORDER BY snapshot_at)
