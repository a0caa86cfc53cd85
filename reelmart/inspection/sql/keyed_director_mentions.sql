-- The director links by title and year, one for every spelling of a name.
-- uses: name_mentions, dim_directors
SELECT movie_title, release_year, name AS director_name, director_id
FROM name_mentions JOIN dim_directors AS d ON lower(d.director_name) = lower(name)
WHERE dimension = 'dim_directors'
