-- Every distinct genre name, numbered in code point order.
-- uses: name_mentions
SELECT rank() OVER (ORDER BY name) AS genre_id, name AS genre_name
FROM name_mentions
WHERE dimension = 'dim_genres'
GROUP BY name
