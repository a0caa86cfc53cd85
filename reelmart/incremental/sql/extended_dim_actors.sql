-- The actor dimension with the corrections' new names numbered after the old ones.
-- uses: dim_actors, merged_casts
SELECT
    row_number() OVER (ORDER BY old.actor_id NULLS LAST, actor_name) AS actor_id,
    actor_name,
    old.actor_id IS NULL AS is_new,
    listed IS NOT NULL AS in_use
FROM dim_actors AS old
FULL JOIN (SELECT DISTINCT actor_name, TRUE AS listed FROM merged_casts) USING (actor_name)
