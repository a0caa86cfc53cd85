-- Every distinct director name, numbered in code point order.
-- uses: name_mentions
SELECT rank() OVER (ORDER BY name) AS director_id, name AS director_name
FROM name_mentions
WHERE dimension = 'dim_directors'
GROUP BY name
