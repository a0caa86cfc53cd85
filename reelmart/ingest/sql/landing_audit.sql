-- What arrived of each file, against what the uploader recorded.
SELECT
    file_id, object_key, source_bytes,
    ifnull(sum(strlen(line) + 1), 0)::BIGINT AS landed_bytes,
    count(*) FILTER (line_no <> 1) AS data_lines,
    CASE
        WHEN object_key IS NULL THEN 'UNLISTED'
        WHEN count(line) = 0 THEN 'MISSING'
        WHEN source_bytes IS NULL THEN 'UNVERIFIED'
        WHEN source_bytes <> landed_bytes THEN 'MISMATCH'
        ELSE 'OK'
    END AS status
FROM landing_files
FULL JOIN landing_lines USING (file_id)
WHERE ends_with(object_key, '/') IS NOT TRUE
GROUP BY file_id, object_key, source_bytes
