-- Every raw title beside the title under which it is de-duplicated.
SELECT rank, title, trim(regexp_replace(title, ' \(dup[0-9]*\)', '', 'g'), ' ') AS movie_title
FROM movies_raw
