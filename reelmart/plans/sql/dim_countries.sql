-- Every distinct country name, numbered in code point order.
-- uses: name_mentions
SELECT rank() OVER (ORDER BY name) AS country_id, name AS country_name
FROM name_mentions
WHERE dimension = 'dim_countries'
GROUP BY name
