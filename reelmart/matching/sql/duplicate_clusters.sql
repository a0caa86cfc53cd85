-- Everything that each movie can reach through near-duplicate pairs.
-- uses: near_duplicate_titles, stg_movies_cleaned
WITH RECURSIVE links (release_year, one, other) AS (
    SELECT release_year, title_a, title_b FROM near_duplicate_titles
    UNION ALL SELECT release_year, title_b, title_a FROM near_duplicate_titles
),
reach (release_year, movie_title, reached) AS (
    SELECT release_year, one, one FROM links
    UNION
    SELECT r.release_year, movie_title, other
    FROM reach AS r JOIN links AS l ON l.release_year = r.release_year AND one = reached
)
SELECT
    r.movie_title, r.release_year, own.movie_id,
    min(member.movie_id) AS kept_movie_id,
    first(reached ORDER BY member.movie_id, reached) AS kept_title,
    count(*) AS cluster_size
FROM reach AS r
JOIN stg_movies_cleaned AS own USING (movie_title, release_year)
JOIN stg_movies_cleaned AS member
    ON member.movie_title = reached AND member.release_year = r.release_year
GROUP BY ALL
