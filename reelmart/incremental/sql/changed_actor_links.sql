-- The links whose number of bridge rows the corrections change.
-- uses: bridge_movie_actor, merged_casts, extended_dim_actors
SELECT
    movie_id, actor_id, actor_name,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after
FROM (
    SELECT movie_id, actor_name, 'before' AS side FROM bridge_movie_actor
    UNION ALL SELECT movie_id, actor_name, 'after' FROM merged_casts
)
JOIN extended_dim_actors USING (actor_name)
GROUP BY ALL
HAVING rows_before <> rows_after
