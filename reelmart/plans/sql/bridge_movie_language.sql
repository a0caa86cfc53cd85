-- Every mention of a language, with its key.
-- uses: name_mentions, dim_languages
SELECT movie_id, language_id, name AS language_name
FROM name_mentions
JOIN dim_languages ON language_name = name
WHERE dimension = 'dim_languages'
