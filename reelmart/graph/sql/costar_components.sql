-- Passes the smallest name along the links until nothing changes.
-- uses: costar_links
WITH RECURSIVE labels (actor_name, component) USING KEY (actor_name) AS (
    SELECT src, min(dst) FROM costar_links GROUP BY src
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels AS changed
    JOIN costar_links ON src = changed.actor_name
    JOIN recurring.labels AS held ON held.actor_name = dst AND held.component > changed.component
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
