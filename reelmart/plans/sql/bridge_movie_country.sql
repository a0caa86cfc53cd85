-- Every mention of a country, with its key.
-- uses: name_mentions, dim_countries
SELECT movie_id, country_id, name AS country_name
FROM name_mentions
JOIN dim_countries ON country_name = name
WHERE dimension = 'dim_countries'
