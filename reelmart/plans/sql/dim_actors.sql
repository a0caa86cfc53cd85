-- Every distinct actor name, numbered in code point order.
-- uses: name_mentions
SELECT rank() OVER (ORDER BY name) AS actor_id, name AS actor_name
FROM name_mentions
WHERE dimension = 'dim_actors'
GROUP BY name
