-- The members of a dimension that are equal in lower case.
-- uses: movie_names
SELECT
    dimension, name,
    count(*) AS movies,
    count(*) OVER (PARTITION BY dimension, lower(name)) AS spellings,
    first(name) OVER (PARTITION BY dimension, lower(name) ORDER BY count(*) DESC, name)
        AS preferred_name
FROM movie_names
GROUP BY dimension, name
QUALIFY spellings > 1
