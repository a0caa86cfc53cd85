-- The names in corrections that no cleaned movie lists.
-- uses: name_mentions
WITH mentioned AS (
    SELECT update_id, changed_at, dimension, trim(piece, ' ') AS name
    FROM movie_updates,
        LATERAL (VALUES
            ('dim_genres', genres),
            ('dim_actors', main_actors),
            ('dim_directors', director),
            ('dim_countries', country),
            ('dim_languages', language)
        ) AS lists (dimension, list),
        unnest(string_split(list, '|')) AS pieces (piece)
    WHERE NOT is_deleted AND rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
)
SELECT dimension, name, count(DISTINCT update_id) AS updates, min(changed_at) AS first_seen
FROM mentioned ANTI JOIN name_mentions USING (dimension, name)
WHERE name <> ''
GROUP BY ALL
