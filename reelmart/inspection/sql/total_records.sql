-- The number of raw rows.
SELECT count(*) AS total_records FROM movies_raw
