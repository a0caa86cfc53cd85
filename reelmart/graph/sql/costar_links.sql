-- Every two actors of one movie, both ways and each with themselves, with their shared movies.
-- uses: movie_names
SELECT a.name AS src, b.name AS dst, count(*) AS weight
FROM movie_names AS a JOIN movie_names AS b USING (movie_title, release_year, dimension)
WHERE dimension = 'dim_actors' AND 'Unknown' NOT IN (a.name, b.name)
GROUP BY ALL
