-- Every mention of an actor, with its key.
-- uses: name_mentions, dim_actors
SELECT movie_id, actor_id, name AS actor_name
FROM name_mentions
JOIN dim_actors ON actor_name = name
WHERE dimension = 'dim_actors'
