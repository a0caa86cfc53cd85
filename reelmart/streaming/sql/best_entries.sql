-- Each movie's best entry and how many entries it has.
-- uses: stg_movies_cleaned, keyed_entries
SELECT m.* EXCLUDE (loaded_at), entries
FROM stg_movies_cleaned AS m
JOIN (
    SELECT movie_title, release_year, count(*) AS entries FROM keyed_entries GROUP BY ALL
) USING (movie_title, release_year)
