-- The raw titles with outer spaces.
SELECT rank, title, trim(title, ' ') AS trimmed FROM movies_raw WHERE title <> trimmed
