-- How many raw rows have a rank, and how many different ranks they have.
SELECT count(rank) AS ranked_rows, count(DISTINCT rank) AS ranks FROM movies_raw
