-- The raw rows that have a rank, a title and a year.
FROM movies_raw WHERE COLUMNS(['rank', 'title', 'year']) IS NOT NULL
