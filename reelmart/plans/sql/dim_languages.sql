-- Every distinct language name, numbered in code point order.
-- uses: name_mentions
SELECT rank() OVER (ORDER BY name) AS language_id, name AS language_name
FROM name_mentions
WHERE dimension = 'dim_languages'
GROUP BY name
