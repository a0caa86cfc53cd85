-- The distinct updates of each hour, and their faults.
SELECT
    date_trunc('hour', changed_at) AS window_start,
    count(*) AS updates,
    count(*) FILTER (is_deleted) AS deletions,
    count(*) FILTER (rank IS NULL OR title IS NULL OR year IS NULL) AS missing_keys,
    count(*) FILTER (
        imdb_rating NOT BETWEEN 0 AND 10 OR rotten_tomatoes_pct NOT BETWEEN 0 AND 100
    ) AS out_of_range,
    count(*) FILTER (loaded_at > changed_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM movie_updates)
GROUP BY ALL
