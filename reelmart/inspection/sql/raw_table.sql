-- The raw table as it is.
FROM movies_raw
