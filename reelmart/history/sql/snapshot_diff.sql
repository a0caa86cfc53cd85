-- The movies that differ between a snapshot and the one before.
-- uses: snapshot_pairs
SELECT
    snapshot_at, movie_title, release_year,
    if(earlier IS NULL, 'added', if(later IS NULL, 'removed', 'changed')) AS change,
    list_sort(list_filter(
        if(change = 'changed', json_keys(to_json(later)), []),
        lambda name: name <> 'snapshot_at'
            AND (to_json(earlier) ->> name) IS DISTINCT FROM (to_json(later) ->> name)
    )) AS changed_columns
FROM snapshot_pairs
WHERE change <> 'changed' OR len(changed_columns) > 0
