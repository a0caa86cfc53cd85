-- The bridge rows whose movie id is gone once the corrections are merged.
-- uses: checked_links, merged_movies
SELECT bridge_table, count(*) AS orphan_count
FROM checked_links ANTI JOIN merged_movies USING (movie_id)
GROUP BY bridge_table
