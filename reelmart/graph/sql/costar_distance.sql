-- A breadth-first search from the actor with the most movies.
-- uses: costar_links
WITH RECURSIVE reached (actor_name, distance, via) USING KEY (actor_name) AS (
    (SELECT src, 0, NULL::TEXT FROM costar_links WHERE src = dst ORDER BY weight DESC, src LIMIT 1)
    UNION ALL
    SELECT dst, min(distance) + 1, min(src)
    FROM reached JOIN costar_links ON src = actor_name
    WHERE dst NOT IN (SELECT actor_name FROM recurring.reached)
    GROUP BY dst
)
FROM (SELECT src AS actor_name FROM costar_links WHERE src = dst)
LEFT JOIN reached USING (actor_name)
