-- How many raw rows are dropped for want of each key, counting each row once.
SELECT
    ['rank', 'title', 'year'][list_position([rank IS NULL, title IS NULL, year IS NULL], TRUE)]
        AS missing_key,
    count(*) AS raw_rows
FROM movies_raw
WHERE missing_key IS NOT NULL
GROUP BY ALL
