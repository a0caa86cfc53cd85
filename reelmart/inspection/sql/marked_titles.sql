-- The raw titles that the chart itself marks as duplicates.
SELECT rank, title, regexp_replace(title, ' \(dup[0-9]*\)', '', 'g') AS unmarked
FROM movies_raw
WHERE title <> unmarked
