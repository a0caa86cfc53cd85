-- The quality measures of each snapshot.
-- uses: snapshot_movies
WITH delivered AS (
    SELECT
        snapshot_at,
        count(*) AS raw_rows,
        count(*) FILTER (rank IS NULL OR title IS NULL OR year IS NULL) AS missing_key_rows
    FROM movie_snapshots
    GROUP BY snapshot_at
)
SELECT
    snapshot_at, raw_rows, missing_key_rows,
    raw_rows - missing_key_rows - count(movie_id) AS duplicate_rows,
    count(movie_id) AS movies,
    count(movie_id) - count(DISTINCT movie_id) AS duplicate_ids,
    count(*) FILTER (
        imdb_rating NOT BETWEEN 0 AND 10 OR rotten_tomatoes_pct NOT BETWEEN 0 AND 100
    ) AS out_of_range,
    avg(imdb_rating) AS avg_rating,
    count(movie_id) - lag(count(movie_id)) OVER (ORDER BY snapshot_at) AS movies_change
FROM delivered
LEFT JOIN snapshot_movies USING (snapshot_at)
GROUP BY snapshot_at, raw_rows, missing_key_rows
